"""Reference SQL (DuckDB) for group figures."""

from ledgerlens.sources.ledger_sql import with_ledger

CONSOLIDATED_SUMMARY_SQL = with_ledger("""
ctree(company, ancestor_company, path) AS (
  SELECT company, company, [company] FROM companies
  UNION ALL
  SELECT u.company, c.parent_company, list_append(u.path, c.parent_company)
  FROM ctree u JOIN companies c ON c.company = u.ancestor_company
  WHERE c.parent_company IN (SELECT company FROM companies) AND NOT list_contains(u.path, c.parent_company)),
gp AS (
  SELECT g.company AS group_company, g.default_currency AS to_cur, p.period_idx, p.to_date AS as_of
  FROM companies g JOIN periods p ON p.company = g.company WHERE g.is_group),
mem AS (
  SELECT gp.*, t.company AS member, co.default_currency AS from_cur
  FROM gp JOIN ctree t ON t.ancestor_company = gp.group_company
  JOIN companies co ON co.company = t.company),
msec AS (
  SELECT m.group_company, m.period_idx, m.member, m.from_cur, m.to_cur, m.as_of, s.root_type,
    coalesce(sum(CASE WHEN s.root_type = 'Asset' THEN r.debit - r.credit ELSE r.credit - r.debit END), 0) AS amount
  FROM mem m
  JOIN (SELECT DISTINCT company, root_type FROM nodes WHERE root_type IN ('Asset', 'Liability', 'Equity')) s
    ON s.company = m.member
  LEFT JOIN (SELECT r.*, n.root_type FROM req r JOIN nodes n ON n.company = r.company AND n.account = r.account) r
    ON r.company = m.member AND r.root_type = s.root_type AND r.posting_date <= m.as_of
  GROUP BY ALL),
rated AS (
  SELECT ms.*,
    CASE WHEN ms.from_cur = ms.to_cur THEN 1 ELSE (
      SELECT arg_min(x.exchange_rate, x.rate_id) FROM exchange_rates x
      WHERE x.from_currency = ms.from_cur AND x.to_currency = ms.to_cur AND x.exchange_rate IS NOT NULL
        AND x.rate_date = (SELECT max(y.rate_date) FROM exchange_rates y
                           WHERE y.from_currency = ms.from_cur AND y.to_currency = ms.to_cur
                             AND y.exchange_rate IS NOT NULL AND y.rate_date <= ms.as_of)) END AS rate
  FROM msec ms),
sums AS (
  SELECT group_company, period_idx,
    sum(round(amount * rate, 2)) FILTER (WHERE root_type = 'Asset') AS a,
    sum(round(amount * rate, 2)) FILTER (WHERE root_type = 'Liability') AS l,
    sum(round(amount * rate, 2)) FILTER (WHERE root_type = 'Equity') AS e
  FROM rated GROUP BY group_company, period_idx)
SELECT gp.group_company, gp.period_idx, coalesce(s.a, 0)::DECIMAL(28,2) AS asset,
       coalesce(s.l, 0)::DECIMAL(28,2) AS liability, coalesce(s.e, 0)::DECIMAL(28,2) AS equity,
       (coalesce(s.a, 0) - coalesce(s.l, 0) - coalesce(s.e, 0))::DECIMAL(28,2) AS profit
FROM gp LEFT JOIN sums s ON s.group_company = gp.group_company AND s.period_idx = gp.period_idx
""")
