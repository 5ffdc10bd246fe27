"""Reference SQL (DuckDB) for the merged and streamed ledger tables."""

from ledgerlens.sources.ledger_sql import LEDGER_INGEST_SQL, with_ledger

# The stream's final clean table equals the batch ingest.
STREAM_LEDGER_INGEST_SQL = LEDGER_INGEST_SQL

LEDGER_UPSERT_MERGE_SQL = with_ledger("""
SELECT entry_id, company, account, posting_date, debit, credit, voucher_type, voucher_no, party_type,
       party, cost_center, project, finance_book, branch, is_cancelled, remarks, created_at, modified
FROM cur
""")

STREAM_ACCOUNT_BALANCES_SQL = with_ledger("""
placed AS (
  SELECT c.entry_id, c.company, c.account, c.debit, c.credit,
         arg_min(y.fiscal_year, y.year_start_date) AS fiscal_year
  FROM clean c JOIN years y ON y.company = c.company
    AND c.posting_date BETWEEN y.year_start_date AND y.year_end_date
  GROUP BY ALL)
SELECT company, account, fiscal_year, sum(debit)::DECIMAL(28,2) AS debit_total,
       sum(credit)::DECIMAL(28,2) AS credit_total, sum(debit - credit)::DECIMAL(28,2) AS net,
       count(*) AS lines
FROM placed GROUP BY company, account, fiscal_year
""")
