"""Reference SQL (DuckDB) for headline figures and chart series."""

from ledgerlens.sources.ledger_sql import PERIODIC, with_ledger

# A, L, E and profit per company with periods: the last period (accumulated) or
# the sum over periods.
_FIGURES = """
last AS (SELECT company, max(period_idx) AS last_idx FROM periods GROUP BY company),
fig AS (
  SELECT l.company,
    coalesce((SELECT sum(amount) FROM sections s WHERE s.company = l.company AND s.root_type = 'Asset' {pick}), 0) AS a,
    coalesce((SELECT sum(amount) FROM sections s WHERE s.company = l.company AND s.root_type = 'Liability' {pick}), 0) AS l,
    coalesce((SELECT sum(amount) FROM sections s WHERE s.company = l.company AND s.root_type = 'Equity' {pick}), 0) AS e,
    coalesce((SELECT sum(profit) FROM profit s WHERE s.company = l.company {pick}), 0) AS p
  FROM last l),
rows AS (
  SELECT company, 'Total Asset' AS label, a AS value, NULL::VARCHAR AS indicator FROM fig
  UNION ALL SELECT company, 'Total Liability', l, NULL FROM fig
  UNION ALL SELECT company, 'Total Equity', e, NULL FROM fig
  UNION ALL SELECT company, 'Provisional Profit / Loss (Credit)', p,
                   CASE WHEN p > 0 THEN 'Green' ELSE 'Red' END FROM fig)
"""
_LAST = _FIGURES.replace("{pick}", "AND s.period_idx = l.last_idx")
_ALL = _FIGURES.replace("{pick}", "")

REPORT_SUMMARY_SQL = with_ledger(_LAST + """
SELECT r.company, r.label, r.value::DECIMAL(28,2) AS value, r.indicator, co.default_currency AS currency
FROM rows r JOIN companies co ON co.company = r.company
""")

REPORT_SUMMARY_PERIODIC_SQL = with_ledger(_ALL + """
SELECT r.company, r.label, r.value::DECIMAL(28,2) AS value, r.indicator,
       (f.a - f.l + f.e)::DECIMAL(28,2) AS primitive, 'bar' AS chart_type
FROM rows r JOIN fig f ON f.company = r.company
""", window=PERIODIC)

PRIMITIVE_SUMMARY_SQL = with_ledger(_LAST + """
SELECT company, (a - l + e)::DECIMAL(28,2) AS value FROM fig
""")

CHART_SERIES_SQL = with_ledger("""
SELECT company,
       CASE root_type WHEN 'Asset' THEN 'Assets' WHEN 'Liability' THEN 'Liabilities' ELSE 'Equity' END AS series,
       period_idx, amount AS value, 'line' AS chart_type
FROM sections
""")
