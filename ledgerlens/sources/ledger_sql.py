"""Reference SQL (DuckDB dialect) for the ledger's building blocks.

These are independent statements of what the Spark jobs compute, used by the
tests to check them. Tables are views named after the input tables. The pieces
are common table expressions for the default request; query constants start with
``WITH RECURSIVE`` followed by ``LEDGER_CTES``.
"""

# Default-request periods: each company's fiscal years starting in 2021 to 2023.
FISCAL_YEAR_PERIODS = """
  SELECT company,
         (row_number() OVER (PARTITION BY company ORDER BY year_start_date, year_end_date, fiscal_year))::INT AS period_idx,
         fiscal_year AS period_key, year_start_date AS from_date, year_end_date AS to_date,
         year_start_date
  FROM years WHERE year(year_start_date) BETWEEN 2021 AND 2023
"""

# Yearly periods cut from 2021-04-01 to 2023-09-30, the last one clipped.
DATE_RANGE_PERIODS = """
  SELECT company, period_idx, 'p' || strftime(to_date, '%Y%m%d') AS period_key, from_date, to_date,
         (SELECT min(y.year_start_date) FROM years y WHERE y.company = x.company
            AND x.from_date BETWEEN y.year_start_date AND y.year_end_date) AS year_start_date
  FROM (
    SELECT co.company, (i + 1)::INT AS period_idx,
           (DATE '2021-04-01' + to_months((12 * i)::INT))::DATE AS from_date,
           least((DATE '2021-04-01' + to_months((12 * (i + 1))::INT))::DATE - 1, DATE '2023-09-30') AS to_date
    FROM companies co, range(0, 3) r(i)) x
"""

ACCUMULATED = "r.posting_date <= p.to_date"
NO_TRANSLATION = "SELECT company, 1 AS rate FROM companies"
PERIODIC = "r.posting_date BETWEEN p.from_date AND p.to_date"

# Reachable accounts with their root's type, depth and path; current versions;
# validity; clean lines; fiscal years per company; the request's periods and
# book-filtered lines; the balance sheet.
_LEDGER_CTES = """
tree(company, account, root_account, root_type, depth, path) AS (
  SELECT company, account, account, root_type, 0, [account]
  FROM chart_accounts WHERE parent_account IS NULL
  UNION ALL
  SELECT c.company, c.account, t.root_account, t.root_type, t.depth + 1, list_append(t.path, c.account)
  FROM chart_accounts c JOIN tree t ON c.company = t.company AND c.parent_account = t.account
),
nodes AS (
  SELECT t.company, t.account, t.root_account, t.root_type, t.depth, t.path,
         c.account_name, c.parent_account, c.is_group, c.schedule, c.root_type AS own_root_type
  FROM tree t JOIN chart_accounts c ON c.company = t.company AND c.account = t.account
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY modified DESC) AS rn
    FROM gl_postings) WHERE rn = 1
),
status AS (
  SELECT c.company, c.account, c.is_group, n.account IS NOT NULL AS reachable
  FROM chart_accounts c LEFT JOIN nodes n ON n.company = c.company AND n.account = c.account
),
checked AS (
  SELECT cur.*,
    CASE WHEN cur.company NOT IN (SELECT company FROM companies) THEN 'unknown_company'
         WHEN s.account IS NULL THEN 'unknown_account'
         WHEN NOT s.reachable THEN 'unreachable_account'
         WHEN s.is_group THEN 'group_account'
         WHEN coalesce(cur.debit, 0) = 0 AND coalesce(cur.credit, 0) = 0 THEN 'zero_amount'
    END AS reason
  FROM cur LEFT JOIN status s ON s.company = cur.company AND s.account = cur.account
  WHERE NOT cur.is_cancelled
),
clean AS (
  SELECT entry_id, company, account, posting_date,
         coalesce(debit, 0)::DECIMAL(18,2) AS debit, coalesce(credit, 0)::DECIMAL(18,2) AS credit,
         (coalesce(debit, 0) - coalesce(credit, 0))::DECIMAL(19,2) AS net,
         voucher_type, voucher_no, party_type, party, cost_center, project, finance_book,
         branch, remarks, created_at, modified
  FROM checked WHERE reason IS NULL
),
own_years AS (
  SELECT DISTINCT company, fiscal_year, year_start_date, year_end_date FROM fiscal_years
  WHERE company IS NOT NULL AND NOT disabled AND company IN (SELECT company FROM companies)
),
years AS (
  SELECT * FROM own_years
  UNION ALL
  SELECT co.company, f.fiscal_year, f.year_start_date, f.year_end_date
  FROM companies co
  CROSS JOIN (SELECT DISTINCT fiscal_year, year_start_date, year_end_date FROM fiscal_years
              WHERE company IS NULL AND NOT disabled) f
  WHERE co.company NOT IN (SELECT company FROM own_years)
),
periods AS ({periods}),
req AS (
  SELECT c.* FROM clean c JOIN companies co ON co.company = c.company
  WHERE c.finance_book IS NULL OR c.finance_book = co.default_finance_book
),
sheet_nodes AS (
  SELECT * FROM nodes WHERE root_type IN ('Asset', 'Liability', 'Equity')
  AND company IN (SELECT company FROM periods)
),
leaf_raw AS (
  SELECT n.company, n.account, n.root_type, p.period_idx,
    coalesce(sum(CASE WHEN n.root_type = 'Asset' THEN r.debit - r.credit
                      ELSE r.credit - r.debit END), 0)::DECIMAL(28,2) AS amount
  FROM sheet_nodes n JOIN periods p ON p.company = n.company
  LEFT JOIN req r ON r.company = n.company AND r.account = n.account AND {window}
  WHERE NOT n.is_group
  GROUP BY n.company, n.account, n.root_type, p.period_idx
),
company_rate AS ({rates}),
leaf AS (
  SELECT l.company, l.account, l.root_type, l.period_idx,
         round(l.amount * cr.rate, 2)::DECIMAL(28,2) AS amount
  FROM leaf_raw l JOIN company_rate cr ON cr.company = l.company
),
pairs AS (
  SELECT company, account AS descendant, unnest(path) AS ancestor FROM sheet_nodes
),
acct AS (
  SELECT a.company, a.account, a.is_group, p.period_idx,
         coalesce(sum(l.amount), 0)::DECIMAL(28,2) AS amount
  FROM sheet_nodes a JOIN periods p ON p.company = a.company
  LEFT JOIN pairs x ON x.company = a.company AND x.ancestor = a.account
  LEFT JOIN leaf l ON l.company = x.company AND l.account = x.descendant AND l.period_idx = p.period_idx
  GROUP BY a.company, a.account, a.is_group, p.period_idx
),
sections AS (
  SELECT s.company, s.root_type, p.period_idx, coalesce(sum(l.amount), 0)::DECIMAL(28,2) AS amount
  FROM (SELECT DISTINCT company, root_type FROM sheet_nodes) s
  JOIN periods p ON p.company = s.company
  LEFT JOIN leaf l ON l.company = s.company AND l.root_type = s.root_type AND l.period_idx = p.period_idx
  GROUP BY s.company, s.root_type, p.period_idx
),
section_wide AS (
  SELECT company, period_idx,
    sum(amount) FILTER (WHERE root_type = 'Asset') AS a,
    coalesce(sum(amount) FILTER (WHERE root_type = 'Liability'), 0) AS l,
    coalesce(sum(amount) FILTER (WHERE root_type = 'Equity'), 0) AS e
  FROM sections GROUP BY company, period_idx
),
profit AS (
  SELECT company, period_idx, (a - (l + e))::DECIMAL(28,2) AS profit,
         ((a - (l + e)) + l + e)::DECIMAL(28,2) AS total_credit,
         bool_or(a - (l + e) <> 0) OVER (PARTITION BY company) AS has_value
  FROM section_wide WHERE a IS NOT NULL
),
sheet_rows AS (
  SELECT a.company, a.period_idx, 'account' AS row_kind, n.root_type, n.account,
         n.account_name, n.parent_account, n.depth::INT AS indent, n.is_group, n.path, a.amount
  FROM acct a JOIN sheet_nodes n ON n.company = a.company AND n.account = a.account
  UNION ALL
  SELECT company, period_idx, 'section_total', root_type, NULL,
         CASE root_type WHEN 'Asset' THEN 'Total Current Assets (Debit)'
                        WHEN 'Liability' THEN 'Total Current Liabilities (Credit)'
                        ELSE 'Total Equity (Credit)' END,
         NULL, NULL, false, NULL, amount
  FROM sections
  UNION ALL
  SELECT company, period_idx, 'provisional', NULL, NULL,
         CASE WHEN has_value THEN 'Provisional Profit / Loss (Credit)' END, NULL, NULL, false, NULL, profit
  FROM profit
  UNION ALL
  SELECT company, period_idx, 'total_credit', NULL, NULL, 'Total (Credit)', NULL, NULL, false, NULL,
         total_credit
  FROM profit
),
sheet AS (
  SELECT r.company, r.period_idx, p.period_key, r.row_kind, r.root_type, r.account,
         r.account_name, r.parent_account, r.indent, r.is_group, r.path,
         co.default_currency AS currency, r.amount::DECIMAL(28,2) AS amount,
         (sum(r.amount) OVER (PARTITION BY r.company, r.row_kind, r.root_type, r.account))::DECIMAL(28,2) AS total
  FROM sheet_rows r
  JOIN periods p ON p.company = r.company AND p.period_idx = r.period_idx
  JOIN companies co ON co.company = r.company
)
"""


def ledger_ctes(periods: str = FISCAL_YEAR_PERIODS, window: str = ACCUMULATED,
                rates: str = NO_TRANSLATION) -> str:
    return (_LEDGER_CTES.replace("{periods}", periods).replace("{window}", window)
            .replace("{rates}", rates))


LEDGER_CTES = ledger_ctes()


def with_ledger(body: str, periods: str = FISCAL_YEAR_PERIODS, window: str = ACCUMULATED,
                rates: str = NO_TRANSLATION) -> str:
    """A complete statement: the ledger CTEs, then ``body``'s extra CTEs and SELECT.

    ``body`` either starts with ``SELECT`` or with further ``name AS (...)`` CTEs
    separated by commas, then its SELECT.
    """
    body = body.strip()
    sep = " " if body.upper().startswith("SELECT") else ",\n"
    return "WITH RECURSIVE " + ledger_ctes(periods, window, rates).strip() + sep + body


LEDGER_INGEST_SQL = with_ledger("""
SELECT entry_id, company, account, posting_date, debit, credit, net, voucher_type, voucher_no,
       party_type, party, cost_center, project, finance_book, branch, remarks, created_at, modified
FROM clean
""")

POSTING_VALIDATION_SQL = with_ledger("""
SELECT entry_id, company, account, reason FROM checked WHERE reason IS NOT NULL
""")

LEDGER_SCAN_SQL = with_ledger("""
SELECT r.entry_id, r.company, r.account, r.posting_date, r.debit, r.credit
FROM req r JOIN (SELECT company, max(to_date) AS report_end FROM periods GROUP BY company) e
  ON e.company = r.company
WHERE r.posting_date <= e.report_end
""")

FINANCE_BOOK_FILTER_SQL = with_ledger("""
SELECT c.entry_id, c.company, c.finance_book
FROM clean c JOIN companies co ON co.company = c.company
WHERE c.finance_book IS NULL OR c.finance_book = 'Tax Book' OR c.finance_book = co.default_finance_book
""")

COST_CENTER_PROJECT_FILTER_SQL = with_ledger("""
SELECT entry_id, company, cost_center, project FROM clean
WHERE cost_center IN ('Main - HPH', 'Sales - HPH') AND project IN ('PROJ-HPH-0001', 'PROJ-HPH-0002')
""")

DIMENSION_FILTER_SQL = with_ledger("""
SELECT entry_id, company, branch FROM clean WHERE branch IN ('Lakeside', 'Harbor Point')
""")

PERIOD_ASSIGNMENT_SQL = with_ledger("""
fys AS (
  SELECT company, min(year_start_date) AS first_year_start FROM years
  WHERE DATE '2021-04-01' BETWEEN year_start_date AND year_end_date GROUP BY company
)
SELECT r.entry_id, r.company, r.posting_date,
  (CASE WHEN f.first_year_start IS NOT NULL AND r.posting_date < f.first_year_start THEN -1
        WHEN r.posting_date < DATE '2021-04-01' THEN 0
        WHEN r.posting_date <= DATE '2022-03-31' THEN 1
        WHEN r.posting_date <= DATE '2023-03-31' THEN 2
        ELSE 3 END)::INT AS period_idx
FROM req r LEFT JOIN fys f ON f.company = r.company
WHERE r.posting_date <= DATE '2023-09-30'
""")
