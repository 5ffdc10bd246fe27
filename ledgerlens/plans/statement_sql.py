"""Reference SQL (DuckDB) for the balance sheet and its statement-level views."""

from ledgerlens.sources.ledger_sql import DATE_RANGE_PERIODS, PERIODIC, with_ledger

_SHEET = """
SELECT company, period_idx, period_key, row_kind, root_type, account, account_name, indent,
       is_group, currency, amount, total
FROM sheet
"""

BALANCE_SHEET_SQL = with_ledger(_SHEET)
BALANCE_SHEET_PERIODIC_SQL = with_ledger(_SHEET, window=PERIODIC)
BALANCE_SHEET_DATE_RANGE_SQL = with_ledger(_SHEET, periods=DATE_RANGE_PERIODS)
STATEMENT_EXPORT_SQL = BALANCE_SHEET_SQL

# Display order of each company's lines.
ORDER_CTES = """
lines AS (SELECT DISTINCT company, row_kind, root_type, account, path FROM sheet),
ordered AS (
  SELECT company, row_kind, root_type, account,
    (row_number() OVER (PARTITION BY company ORDER BY
       CASE row_kind WHEN 'provisional' THEN 5 WHEN 'total_credit' THEN 6
            ELSE CASE root_type WHEN 'Asset' THEN 1 WHEN 'Liability' THEN 2 ELSE 3 END END,
       CASE row_kind WHEN 'section_total' THEN 1 ELSE 0 END,
       path NULLS FIRST))::INT AS row_order
  FROM lines)
"""

STATEMENT_ORDER_SQL = with_ledger(ORDER_CTES + "SELECT * FROM ordered")

STATEMENT_UNION_SQL = with_ledger("""
SELECT company, period_idx, row_kind, root_type, account,
       row_kind IN ('provisional', 'total_credit', 'unclosed') AS warn_if_negative, amount
FROM sheet
""")

ROW_TOTALS_SQL = with_ledger("""
SELECT DISTINCT company, row_kind, root_type, account, total FROM sheet
""")

PERIOD_PIVOT_SQL = with_ledger("""
keys AS (SELECT company, list(period_key ORDER BY period_idx) AS period_keys FROM periods GROUP BY company)
SELECT s.company, s.row_kind, s.root_type, s.account, s.account_name, s.indent,
       max(s.amount) FILTER (WHERE s.period_idx = 1) AS p1,
       max(s.amount) FILTER (WHERE s.period_idx = 2) AS p2,
       max(s.amount) FILTER (WHERE s.period_idx = 3) AS p3,
       coalesce(list(s.amount ORDER BY s.period_idx) FILTER (WHERE s.period_idx > 3), []) AS further,
       s.total, k.period_keys
FROM sheet s JOIN keys k ON k.company = s.company
GROUP BY s.company, s.row_kind, s.root_type, s.account, s.account_name, s.indent, s.total, k.period_keys
""")

GROWTH_VIEW_SQL = with_ledger("""
g AS (
  SELECT *, lag(amount) OVER (PARTITION BY company, row_kind, root_type, account ORDER BY period_idx) AS prev,
         lag(period_idx) OVER (PARTITION BY company, row_kind, root_type, account ORDER BY period_idx) AS prev_idx
  FROM sheet)
SELECT company, period_idx, row_kind, root_type, account, amount,
  CASE WHEN prev_idx = period_idx - 1 AND prev <> 0
       THEN round((amount - prev) * 100 / abs(prev), 2)::DECIMAL(38,2) END AS growth
FROM g
""")

LATEST_PERIOD_SQL = with_ledger("""
SELECT company, period_idx, row_kind, root_type, account, amount FROM sheet s
WHERE period_idx = (SELECT max(period_idx) FROM sheet t WHERE t.company = s.company)
""")

_STMT = "company, period_idx, row_kind, root_type, account, account_name, indent, amount"

LEVEL_FILTER_SQL = with_ledger(f"""
SELECT {_STMT} FROM sheet WHERE coalesce(indent, 0) + 1 <= 2
""")

# Accounts that are non-zero somewhere in their subtree.
_SHOWN = """
shown AS (
  SELECT DISTINCT x.company, x.ancestor AS account FROM pairs x
  JOIN acct a ON a.company = x.company AND a.account = x.descendant WHERE a.amount <> 0)
"""

ZERO_ROW_FILTER_SQL = with_ledger(_SHOWN + f"""
SELECT {_STMT} FROM sheet s
WHERE s.account IS NULL OR EXISTS (SELECT 1 FROM shown w WHERE w.company = s.company AND w.account = s.account)
""")

DROP_ROOT_GROUPS_SQL = with_ledger(f"""
SELECT {_STMT} FROM sheet WHERE NOT (is_group AND coalesce(parent_account, '') = '')
""")

RELABEL_SQL = with_ledger("""
SELECT company, period_idx, row_kind, root_type, account, account_name FROM sheet
""")

MASK_ROOT_AMOUNTS_SQL = with_ledger("""
SELECT company, period_idx, row_kind, root_type, account, indent,
       CASE WHEN indent = 0 THEN NULL ELSE amount END AS amount,
       CASE WHEN indent = 0 THEN NULL ELSE total END AS total
FROM sheet
""")

STATUTORY_VIEW_SQL = with_ledger(_SHOWN + """
SELECT company, period_idx, period_key, row_kind, root_type, account, account_name, indent,
       is_group, currency,
       CASE WHEN indent = 0 THEN NULL ELSE amount END AS amount,
       CASE WHEN indent = 0 THEN NULL ELSE total END AS total
FROM sheet s
WHERE (row_kind = 'account' AND indent <= 2
       AND EXISTS (SELECT 1 FROM shown w WHERE w.company = s.company AND w.account = s.account))
   OR row_kind IN ('provisional', 'total_credit')
""")

SCHEDULE_JOIN_SQL = with_ledger("""
SELECT s.company, s.period_idx, s.row_kind, s.root_type, s.account, s.is_group,
       CASE WHEN c.schedule <> '' THEN c.schedule END AS schedule
FROM sheet s LEFT JOIN chart_accounts c ON c.account = s.account AND c.company = s.company
""")

# Rate from each company's currency to USD on its report end: the latest non-NULL
# rate on or before it, the smallest rate_id among that date's rates.
_USD_RATES = """
  SELECT co.company,
    CASE WHEN co.default_currency = 'USD' THEN 1 ELSE (
      SELECT arg_min(x.exchange_rate, x.rate_id) FROM exchange_rates x
      WHERE x.from_currency = co.default_currency AND x.to_currency = 'USD'
        AND x.exchange_rate IS NOT NULL
        AND x.rate_date = (SELECT max(y.rate_date) FROM exchange_rates y
                           WHERE y.from_currency = co.default_currency AND y.to_currency = 'USD'
                             AND y.exchange_rate IS NOT NULL AND y.rate_date <= e.report_end))
    END AS rate
  FROM companies co
  JOIN (SELECT company, max(to_date) AS report_end FROM periods GROUP BY company) e ON e.company = co.company
"""

CURRENCY_TRANSLATION_SQL = with_ledger("""
SELECT company, period_idx, row_kind, root_type, account, amount, 'USD' AS currency FROM sheet
""", rates=_USD_RATES)
