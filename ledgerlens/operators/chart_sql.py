"""Reference SQL (DuckDB) for the chart of accounts and company trees."""

from ledgerlens.sources.ledger_sql import with_ledger

ACCOUNT_TREE_SQL = with_ledger("""
SELECT company, path[i] AS ancestor, account AS descendant, (depth - i + 1)::INT AS distance,
       depth::INT AS depth
FROM (SELECT *, unnest(range(1, len(path) + 1)) AS i FROM tree)
""")

ACCOUNT_SCAN_SQL = with_ledger("""
SELECT company, account, root_type, is_group,
       CASE WHEN root_type = 'Asset' THEN 'Debit' ELSE 'Credit' END AS side,
       CASE WHEN root_type = 'Asset' THEN 1 ELSE -1 END AS sign
FROM nodes WHERE root_type IN ('Asset', 'Liability', 'Equity')
""")

SCHEDULE_MAP_SQL = """
SELECT account, company, schedule FROM chart_accounts WHERE schedule IS NOT NULL AND schedule <> ''
"""

SCHEDULE_TAG_CLEANUP_SQL = """
SELECT account, company, is_group,
       CASE WHEN is_group THEN nullif(schedule, '') END AS schedule
FROM chart_accounts
"""

SCHEDULE_TAG_AUDIT_SQL = """
SELECT account, company, schedule, 'invalid' AS problem FROM chart_accounts
WHERE schedule IS NOT NULL AND schedule <> ''
  AND NOT regexp_full_match(schedule, 'SCHED ([1-9]|1[0-9]|2[0-3])')
UNION ALL
SELECT account, company, schedule, 'on_leaf' FROM chart_accounts
WHERE schedule IS NOT NULL AND schedule <> '' AND NOT is_group
"""

SCHEDULE_SUBTREES_SQL = with_ledger("""
heads AS (SELECT company, account FROM nodes
          WHERE is_group AND parent_account IS NOT NULL AND schedule IS NOT NULL AND schedule <> ''),
up AS (
  SELECT n.company, n.account, n.path[i] AS ancestor, len(n.path) - i AS distance
  FROM (SELECT *, unnest(range(1, len(path) + 1)) AS i FROM nodes
        WHERE NOT is_group AND root_type IN ('Asset', 'Liability', 'Equity')) n),
hits AS (
  SELECT up.company, up.account, arg_min(up.ancestor, up.distance) AS block_account
  FROM up JOIN heads h ON h.company = up.company AND h.account = up.ancestor
  WHERE up.distance >= 1 GROUP BY up.company, up.account)
SELECT h.company, h.account, h.block_account, c.schedule
FROM hits h JOIN chart_accounts c ON c.account = h.block_account AND c.company = h.company
""")

COMPANY_TREE_SQL = """
WITH RECURSIVE up(company, ancestor_company, distance, path) AS (
  SELECT company, company, 0, [company] FROM companies
  UNION ALL
  SELECT u.company, c.parent_company, u.distance + 1, list_append(u.path, c.parent_company)
  FROM up u JOIN companies c ON c.company = u.ancestor_company
  WHERE c.parent_company IN (SELECT company FROM companies)
    AND NOT list_contains(u.path, c.parent_company)
)
SELECT ancestor_company, company, distance::INT AS distance FROM up
"""

CHART_VALIDATION_SQL = with_ledger("""
walk(company, start, cur, path) AS (
  SELECT c.company, c.account, c.account, [c.account] FROM chart_accounts c
  WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.company = c.company AND n.account = c.account)
  UNION ALL
  SELECT w.company, w.start, c.parent_account, list_append(w.path, c.parent_account)
  FROM walk w JOIN chart_accounts c ON c.company = w.company AND c.account = w.cur
  WHERE c.parent_account IS NOT NULL AND NOT list_contains(w.path, c.parent_account)
),
on_cycle AS (
  SELECT DISTINCT w.company, w.start AS account FROM walk w
  JOIN chart_accounts c ON c.company = w.company AND c.account = w.cur
  WHERE c.parent_account = w.start
),
with_parent AS (
  SELECT c.*, p.account IS NOT NULL AS parent_found, p.is_group AS parent_is_group
  FROM chart_accounts c LEFT JOIN chart_accounts p ON p.company = c.company AND p.account = c.parent_account
)
SELECT account, company, 'missing_parent' AS problem FROM with_parent
WHERE parent_account IS NOT NULL AND NOT parent_found
UNION ALL SELECT account, company, 'cycle' FROM on_cycle
UNION ALL
SELECT c.account, c.company, 'no_root' FROM with_parent c
WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.company = c.company AND n.account = c.account)
  AND NOT (c.parent_account IS NOT NULL AND NOT c.parent_found)
  AND NOT EXISTS (SELECT 1 FROM on_cycle o WHERE o.company = c.company AND o.account = c.account)
UNION ALL SELECT account, company, 'leaf_parent' FROM with_parent WHERE parent_is_group = false
UNION ALL SELECT account, company, 'missing_root_type' FROM chart_accounts WHERE root_type IS NULL
UNION ALL
SELECT account, company, 'root_type_mismatch' FROM nodes
WHERE own_root_type IS NOT NULL AND own_root_type <> coalesce(root_type, '')
""")
