"""Reference SQL (DuckDB) for balance sheets by schedule."""

from ledgerlens.plans.statement_sql import ORDER_CTES
from ledgerlens.sources.ledger_sql import with_ledger

# Statement rows without root groups, with display order; tagged non-root sheet
# groups (block heads) and each member's nearest head.
_BLOCKS = ORDER_CTES + """,
rows AS (
  SELECT s.*, o.row_order FROM sheet s
  JOIN ordered o ON o.company = s.company AND o.row_kind = s.row_kind
   AND o.root_type IS NOT DISTINCT FROM s.root_type AND o.account IS NOT DISTINCT FROM s.account
  WHERE NOT (s.is_group AND coalesce(s.parent_account, '') = '')),
heads AS (
  SELECT company, account AS block_account, schedule, root_type FROM sheet_nodes
  WHERE is_group AND parent_account IS NOT NULL AND schedule IS NOT NULL AND schedule <> ''),
up AS (
  SELECT n.company, n.account, n.path[i] AS ancestor, len(n.path) - i AS distance
  FROM (SELECT *, unnest(range(1, len(path) + 1)) AS i FROM sheet_nodes WHERE NOT is_group) n),
members AS (
  SELECT up.company, up.account, arg_min(up.ancestor, up.distance) AS block_account
  FROM up JOIN heads h ON h.company = up.company AND h.block_account = up.ancestor
  WHERE up.distance >= 1 GROUP BY up.company, up.account),
hdr AS (
  SELECT r.company, r.period_idx, r.root_type, h.block_account, h.schedule, r.account_name, r.row_order
  FROM rows r JOIN heads h ON h.company = r.company AND h.block_account = r.account),
mem AS (
  SELECT r.*, m.block_account FROM rows r
  JOIN members m ON m.company = r.company AND m.account = r.account WHERE r.row_kind = 'account')
"""

BALANCE_SHEET_SCHEDULE_SQL = with_ledger(_BLOCKS + """
SELECT company, period_idx, 'schedule_header' AS row_kind, root_type, block_account, schedule,
       NULL AS account, account_name, NULL::DECIMAL(28,2) AS amount FROM hdr
UNION ALL
SELECT company, period_idx, row_kind, root_type, block_account, '', account, account_name, amount FROM mem
UNION ALL
SELECT h.company, h.period_idx, 'schedule_total', h.root_type, h.block_account, '', NULL, 'Total',
       (SELECT sum(m.amount) FROM mem m WHERE m.company = h.company AND m.block_account = h.block_account
          AND m.period_idx = h.period_idx)::DECIMAL(28,2)
FROM hdr h
UNION ALL
SELECT r.company, r.period_idx, r.row_kind, r.root_type, NULL, NULL, r.account, r.account_name, r.amount
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM heads h WHERE h.company = r.company AND h.block_account = r.account)
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.company = r.company AND m.account = r.account)
""")

SCHEDULE_SUBTOTALS_SQL = with_ledger(_BLOCKS + """
SELECT h.company, h.block_account, h.schedule, p.period_idx,
  (SELECT sum(a.amount) FROM members m JOIN acct a ON a.company = m.company AND a.account = m.account
   WHERE m.company = h.company AND m.block_account = h.block_account AND a.period_idx = p.period_idx
  )::DECIMAL(28,2) AS subtotal
FROM heads h JOIN periods p ON p.company = h.company
""")

SCHEDULE_LAYOUT_SQL = with_ledger(_BLOCKS + """,
laid AS (
  SELECT company, period_idx, block_account, 1 AS slot, NULL AS account, account_name, schedule,
         0 AS indent, true AS is_group, NULL::DECIMAL(28,2) AS amount, row_order AS head_order,
         0 AS member_order FROM hdr
  UNION ALL
  SELECT m.company, m.period_idx, m.block_account, 2, m.account, m.account_name, '', m.indent, false,
         m.amount, h.row_order, m.row_order
  FROM mem m JOIN hdr h ON h.company = m.company AND h.period_idx = m.period_idx
   AND h.block_account = m.block_account
  UNION ALL
  SELECT h.company, h.period_idx, h.block_account, 3, NULL, 'Total', '', 1, true,
         (SELECT sum(m.amount) FROM mem m WHERE m.company = h.company AND m.block_account = h.block_account
            AND m.period_idx = h.period_idx)::DECIMAL(28,2), h.row_order, 0
  FROM hdr h)
SELECT company, period_idx, block_account, slot::INT AS slot, account, account_name, schedule,
       indent::INT AS indent, is_group, amount,
       (row_number() OVER (PARTITION BY company, period_idx ORDER BY head_order, slot, member_order))::INT AS position
FROM laid
""")

# Sequential membership: the latest group line at or before each line opens its block.
_SEGMENTS = ORDER_CTES + """,
seq_lines AS (
  SELECT DISTINCT o.company, o.row_order, s.row_kind, s.root_type, s.account, s.is_group,
         CASE WHEN c.schedule <> '' THEN c.schedule END AS tag
  FROM ordered o
  JOIN sheet s ON s.company = o.company AND s.row_kind = o.row_kind
   AND s.root_type IS NOT DISTINCT FROM o.root_type AND s.account IS NOT DISTINCT FROM o.account
  LEFT JOIN chart_accounts c ON c.company = s.company AND c.account = s.account
  WHERE NOT (s.is_group AND coalesce(s.parent_account, '') = '')),
walk AS (
  SELECT *, last_value(CASE WHEN is_group THEN row_order END IGNORE NULLS) OVER (
      PARTITION BY company ORDER BY row_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opener
  FROM seq_lines),
seg AS (
  SELECT w.company, g.account AS block_account, g.tag AS schedule, w.row_order, w.row_kind,
         w.root_type, w.account
  FROM walk w JOIN seq_lines g ON g.company = w.company AND g.row_order = w.opener
  WHERE NOT w.is_group AND g.tag IS NOT NULL)
"""

SCHEDULE_SEGMENTS_SQL = with_ledger(_SEGMENTS + "SELECT * FROM seg")

BALANCE_SHEET_SCHEDULE_SEQUENTIAL_SQL = with_ledger(_SEGMENTS + """,
rows AS (
  SELECT s.*, o.row_order FROM sheet s
  JOIN ordered o ON o.company = s.company AND o.row_kind = s.row_kind
   AND o.root_type IS NOT DISTINCT FROM s.root_type AND o.account IS NOT DISTINCT FROM s.account
  WHERE NOT (s.is_group AND coalesce(s.parent_account, '') = '')),
tagged AS (SELECT l.company, l.row_order, l.tag FROM seq_lines l WHERE l.is_group AND l.tag IS NOT NULL),
hdr AS (
  SELECT r.company, r.period_idx, r.root_type, r.account AS block_account, t.tag AS schedule, r.account_name
  FROM rows r JOIN tagged t ON t.company = r.company AND t.row_order = r.row_order),
mem AS (
  SELECT r.*, g.block_account FROM rows r JOIN seg g ON g.company = r.company AND g.row_order = r.row_order)
SELECT company, period_idx, 'schedule_header' AS row_kind, root_type, block_account, schedule,
       NULL AS account, account_name, NULL::DECIMAL(28,2) AS amount FROM hdr
UNION ALL
SELECT company, period_idx, row_kind, root_type, block_account, '', account, account_name, amount FROM mem
UNION ALL
SELECT h.company, h.period_idx, 'schedule_total', h.root_type, h.block_account, '', NULL, 'Total',
       (SELECT sum(m.amount) FROM mem m WHERE m.company = h.company AND m.block_account = h.block_account
          AND m.period_idx = h.period_idx)::DECIMAL(28,2)
FROM hdr h
UNION ALL
SELECT r.company, r.period_idx, r.row_kind, r.root_type, NULL, NULL, r.account, r.account_name, r.amount
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM tagged t WHERE t.company = r.company AND t.row_order = r.row_order)
  AND NOT EXISTS (SELECT 1 FROM seg g WHERE g.company = r.company AND g.row_order = r.row_order)
""")
