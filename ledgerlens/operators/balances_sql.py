"""Reference SQL (DuckDB) for account balances and the closing lines."""

from ledgerlens.sources.ledger_sql import PERIODIC, with_ledger

PERIOD_MOVEMENTS_SQL = with_ledger("""
SELECT company, account, period_idx, amount AS movement FROM leaf
""", window=PERIODIC)

ACCUMULATED_BALANCES_SQL = with_ledger("""
SELECT company, account, period_idx, amount AS balance FROM leaf
""")

HIERARCHY_ROLLUP_SQL = with_ledger("""
SELECT company, account, is_group, period_idx, amount FROM acct
""")

SECTION_TOTALS_SQL = with_ledger("""
SELECT company, root_type, period_idx, amount FROM sections
""")

PROVISIONAL_PROFIT_LOSS_SQL = with_ledger("""
SELECT company, period_idx, profit, has_value FROM profit
""")

TOTAL_CREDIT_SQL = with_ledger("""
SELECT company, period_idx, total_credit FROM profit
""")

# Opening balance of each non-group sheet account: lines before the first period's
# fiscal-year start.
_OPENING = """
op_leaf AS (
  SELECT n.company, n.account, n.root_type,
    coalesce(sum(CASE WHEN n.root_type = 'Asset' THEN r.debit - r.credit
                      ELSE r.credit - r.debit END), 0) AS opening
  FROM sheet_nodes n
  JOIN (SELECT company, year_start_date AS ys FROM periods WHERE period_idx = 1) p ON p.company = n.company
  LEFT JOIN req r ON r.company = n.company AND r.account = n.account AND r.posting_date < p.ys
  WHERE NOT n.is_group
  GROUP BY n.company, n.account, n.root_type),
chk AS (
  SELECT company,
    round(round(coalesce(sum(opening) FILTER (WHERE root_type = 'Asset'), 0), 2)
          - round(coalesce(sum(opening) FILTER (WHERE root_type = 'Liability'), 0), 2)
          - round(coalesce(sum(opening) FILTER (WHERE root_type = 'Equity'), 0), 2), 2)::DECIMAL(28,2) AS difference
  FROM op_leaf GROUP BY company)
"""

OPENING_BALANCES_SQL = with_ledger(_OPENING + """
SELECT a.company, a.account, a.root_type, coalesce(sum(o.opening), 0)::DECIMAL(28,2) AS opening_balance
FROM sheet_nodes a
LEFT JOIN pairs x ON x.company = a.company AND x.ancestor = a.account
LEFT JOIN op_leaf o ON o.company = x.company AND o.account = x.descendant
GROUP BY a.company, a.account, a.root_type
""")

OPENING_BALANCE_CHECK_SQL = with_ledger(_OPENING + """
SELECT company, difference,
       CASE WHEN difference <> 0 THEN 'Previous Financial Year is not closed' END AS message
FROM chk
""")

UNCLOSED_YEAR_ADJUSTMENT_SQL = with_ledger(_OPENING + """
SELECT p.company, 'unclosed' AS row_kind, p.period_idx,
       'Unclosed Fiscal Years Profit / Loss (Credit)' AS account_name, c.difference AS amount,
       c.difference AS total
FROM periods p JOIN chk c ON c.company = p.company WHERE c.difference <> 0
UNION ALL
SELECT p.company, 'provisional', p.period_idx,
       CASE WHEN p.has_value THEN 'Provisional Profit / Loss (Credit)' END,
       (p.profit - c.difference)::DECIMAL(28,2),
       (sum(p.profit) OVER (PARTITION BY p.company))::DECIMAL(28,2)
FROM profit p JOIN chk c ON c.company = p.company WHERE c.difference <> 0
""")

PROFIT_RECONCILIATION_SQL = with_ledger("""
ile AS (
  SELECT p.company, p.period_idx, coalesce(sum(r.credit - r.debit), 0) AS ile
  FROM periods p
  LEFT JOIN (SELECT r.* FROM req r JOIN nodes n ON n.company = r.company AND n.account = r.account
             WHERE n.root_type IN ('Income', 'Expense')) r
    ON r.company = p.company AND r.posting_date <= p.to_date
  GROUP BY p.company, p.period_idx)
SELECT f.company, f.period_idx, f.profit, i.ile::DECIMAL(28,2) AS income_less_expense,
       (f.profit - i.ile)::DECIMAL(28,2) AS difference
FROM profit f JOIN ile i ON i.company = f.company AND i.period_idx = f.period_idx
""")
