"""Reference SQL (DuckDB) for fiscal years and reporting periods."""

from ledgerlens.sources.ledger_sql import DATE_RANGE_PERIODS, with_ledger

FISCAL_PERIODS_SQL = with_ledger("""
span AS (
  SELECT company, min(year_start_date) AS f, max(year_end_date) AS e FROM years
  WHERE year(year_start_date) BETWEEN 2021 AND 2023 GROUP BY company),
q AS (
  SELECT s.company, (i + 1)::INT AS period_idx,
         (s.f + to_months((3 * i)::INT))::DATE AS from_date,
         least((s.f + to_months((3 * (i + 1))::INT))::DATE - 1, s.e) AS to_date
  FROM span s, range(0, 60) r(i)
  WHERE (s.f + to_months((3 * i)::INT))::DATE <= s.e)
SELECT q.company, q.period_idx, 'p' || strftime(q.to_date, '%Y%m%d') AS period_key, q.from_date,
       q.to_date,
       (SELECT min(y.year_start_date) FROM years y WHERE y.company = q.company
          AND q.from_date BETWEEN y.year_start_date AND y.year_end_date) AS year_start_date
FROM q
""")

DATE_RANGE_PERIODS_SQL = with_ledger("""
SELECT company, period_idx, period_key, from_date, to_date, year_start_date,
       max(CASE WHEN period_idx = 1 THEN year_start_date END) OVER (PARTITION BY company) AS first_year_start
FROM periods
""", periods=DATE_RANGE_PERIODS)

FISCAL_YEAR_VALIDATION_SQL = """
WITH active AS (SELECT * FROM fiscal_years WHERE NOT disabled),
own AS (SELECT company, fiscal_year, year_start_date, year_end_date, count(*) AS copies
        FROM active WHERE company IN (SELECT company FROM companies)
        GROUP BY ALL),
shared AS (SELECT fiscal_year, year_start_date, year_end_date, count(*) AS copies
           FROM active WHERE company IS NULL GROUP BY ALL),
yrs AS (
  SELECT * FROM own
  UNION ALL
  SELECT co.company, s.* FROM companies co CROSS JOIN shared s
  WHERE co.company NOT IN (SELECT company FROM own)),
pairs AS (
  SELECT a.company, a.fiscal_year FROM yrs a JOIN yrs b ON a.company = b.company
   AND (a.fiscal_year, a.year_start_date, a.year_end_date) <> (b.fiscal_year, b.year_start_date, b.year_end_date)
   AND a.year_start_date <= b.year_end_date AND b.year_start_date <= a.year_end_date),
ordered AS (
  SELECT *, max({'reach': year_end_date, 's': year_start_date, 'y': fiscal_year})
              OVER (PARTITION BY company ORDER BY year_start_date, year_end_date, fiscal_year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last,
         lead(year_start_date) OVER (PARTITION BY company ORDER BY year_start_date, year_end_date, fiscal_year) AS next_start
  FROM yrs)
SELECT DISTINCT * FROM (
  SELECT company, fiscal_year, 'repeated' AS problem FROM yrs WHERE copies > 1
  UNION ALL SELECT company, fiscal_year, 'overlap' FROM pairs
  UNION ALL SELECT company, last.y, 'gap' FROM ordered WHERE next_start > last.reach + 1
  UNION ALL SELECT company, fiscal_year, 'bad_range' FROM yrs WHERE year_end_date < year_start_date)
"""
