"""Reference SQL (DuckDB) for the ledger audits."""

from ledgerlens.sources.ledger_sql import with_ledger

VOUCHER_BALANCE_CHECK_SQL = with_ledger("""
v AS (
  SELECT company, voucher_no, sum(coalesce(debit, 0))::DECIMAL(28,2) AS debit_total,
         sum(coalesce(credit, 0))::DECIMAL(28,2) AS credit_total, count(*) AS lines
  FROM cur WHERE NOT is_cancelled GROUP BY company, voucher_no)
SELECT company, voucher_no, debit_total, credit_total,
       (debit_total - credit_total)::DECIMAL(28,2) AS difference, lines
FROM v WHERE debit_total <> credit_total
""")

CANCELLED_VOUCHER_AUDIT_SQL = with_ledger("""
SELECT company, voucher_no, count(*) FILTER (WHERE is_cancelled) AS flagged_lines,
       sum(coalesce(debit, 0) - coalesce(credit, 0)) FILTER (WHERE is_cancelled)::DECIMAL(28,2) AS net,
       max(modified) FILTER (WHERE is_cancelled) AS cancelled_at,
       count(*) FILTER (WHERE NOT is_cancelled) AS open_lines
FROM cur GROUP BY company, voucher_no HAVING count(*) FILTER (WHERE is_cancelled) > 0
""")

LATE_POSTINGS_SQL = with_ledger("""
hit AS (
  SELECT c.entry_id, c.company, c.posting_date, c.created_at,
         arg_min(y.fiscal_year, y.year_start_date) AS fiscal_year,
         arg_min(y.year_end_date, y.year_start_date) AS year_end_date
  FROM clean c JOIN years y ON y.company = c.company
    AND c.posting_date BETWEEN y.year_start_date AND y.year_end_date
  GROUP BY c.entry_id, c.company, c.posting_date, c.created_at)
SELECT entry_id, company, posting_date, fiscal_year, created_at,
       (created_at::DATE - year_end_date)::INT AS days_late
FROM hit WHERE created_at::DATE > year_end_date
""")

_IN_RANGE = "year_end_date >= DATE '2018-01-01' AND year_start_date <= DATE '2025-12-31'"

TRIAL_BALANCE_SQL = with_ledger(f"""
ry AS (SELECT * FROM years WHERE {_IN_RANGE}),
acc AS (SELECT n.company, n.account FROM nodes n WHERE NOT n.is_group
        AND n.company IN (SELECT company FROM companies)),
t AS (
  SELECT a.company, a.account, y.fiscal_year,
    coalesce(sum(c.debit - c.credit) FILTER (WHERE c.posting_date < y.year_start_date), 0) AS opening,
    coalesce(sum(c.debit) FILTER (WHERE c.posting_date BETWEEN y.year_start_date AND y.year_end_date), 0) AS debit,
    coalesce(sum(c.credit) FILTER (WHERE c.posting_date BETWEEN y.year_start_date AND y.year_end_date), 0) AS credit
  FROM acc a JOIN ry y ON y.company = a.company
  LEFT JOIN clean c ON c.company = a.company AND c.account = a.account AND c.posting_date <= y.year_end_date
  GROUP BY a.company, a.account, y.fiscal_year)
SELECT company, account, fiscal_year, opening::DECIMAL(28,2) AS opening,
       debit::DECIMAL(28,2) AS debit, credit::DECIMAL(28,2) AS credit,
       (opening + debit - credit)::DECIMAL(28,2) AS closing
FROM t
""")

DAILY_ACCOUNT_BALANCES_SQL = with_ledger("""
d AS (SELECT company, account, posting_date, sum(debit - credit) AS day_net, count(*) AS lines
      FROM clean GROUP BY company, account, posting_date)
SELECT company, account, posting_date, day_net::DECIMAL(28,2) AS day_net,
       (sum(day_net) OVER (PARTITION BY company, account ORDER BY posting_date))::DECIMAL(28,2) AS balance,
       lines
FROM d
""")

FISCAL_YEAR_CLOSING_STATUS_SQL = with_ledger(f"""
ry AS (SELECT * FROM years WHERE {_IN_RANGE}),
pl AS (SELECT company, account FROM nodes WHERE root_type IN ('Income', 'Expense'))
SELECT y.company, y.fiscal_year,
  coalesce(sum(c.credit - c.debit) FILTER (
      WHERE (c.company, c.account) IN (SELECT (company, account) FROM pl)
        AND c.voucher_type <> 'Period Closing Voucher'), 0)::DECIMAL(28,2) AS pl_net,
  coalesce(bool_or(c.voucher_type = 'Period Closing Voucher' AND c.posting_date = y.year_end_date), false) AS closed
FROM ry y LEFT JOIN clean c ON c.company = y.company
  AND c.posting_date BETWEEN y.year_start_date AND y.year_end_date
GROUP BY y.company, y.fiscal_year
""")
