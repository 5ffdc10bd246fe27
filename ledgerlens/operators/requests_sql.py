"""Reference SQL (DuckDB) for checking queued report requests."""

from ledgerlens.sources.ledger_sql import with_ledger

REPORT_CURRENCY_SQL = """
SELECT r.request_id, r.company, coalesce(r.presentation_currency, co.default_currency) AS currency
FROM report_requests r LEFT JOIN companies co ON co.company = r.company
"""

REPORT_REQUEST_VALIDATION_SQL = with_ledger("""
fy AS (SELECT company, fiscal_year, min(year_start_date) AS s FROM years GROUP BY company, fiscal_year),
cur_list AS (SELECT from_currency AS c FROM exchange_rates UNION SELECT to_currency FROM exchange_rates),
lv AS (
  SELECT r.*, trim(r.level) AS t,
    CASE WHEN regexp_full_match(trim(r.level), '[0-9]+') AND TRY_CAST(trim(r.level) AS INT) BETWEEN 1 AND 4
         THEN TRY_CAST(trim(r.level) AS INT) END AS n,
    f1.s AS from_s, f2.s AS to_s
  FROM report_requests r
  LEFT JOIN fy f1 ON f1.company = r.company AND f1.fiscal_year = r.from_fiscal_year
  LEFT JOIN fy f2 ON f2.company = r.company AND f2.fiscal_year = r.to_fiscal_year),
chk AS (
  SELECT request_id, n,
    CASE WHEN company NOT IN (SELECT company FROM companies) THEN 'unknown_company'
         WHEN filter_based_on = 'Fiscal Year' AND NOT coalesce(from_s <= to_s, false) THEN 'bad_fiscal_years'
         WHEN filter_based_on = 'Date Range' AND NOT coalesce(period_start_date <= period_end_date, false) THEN 'bad_date_range'
         WHEN periodicity NOT IN ('Yearly', 'Half-Yearly', 'Quarterly', 'Monthly') THEN 'bad_periodicity'
         WHEN NOT (level IS NULL OR t IN ('', 'All') OR n IS NOT NULL) THEN 'bad_level'
         WHEN presentation_currency IS NOT NULL AND presentation_currency NOT IN (SELECT c FROM cur_list)
              THEN 'unknown_currency'
    END AS reason
  FROM lv)
SELECT request_id, reason IS NULL AS valid, reason, n::INT AS level_num FROM chk
""")
