"""Reference SQL (DuckDB) for exchange rates."""

EXCHANGE_RATE_ASOF_SQL = """
WITH dated AS (
  SELECT from_currency, to_currency, rate_date, arg_min(exchange_rate, rate_id) AS rate
  FROM exchange_rates WHERE exchange_rate IS NOT NULL
  GROUP BY from_currency, to_currency, rate_date),
pairs AS (SELECT from_currency, to_currency, min(rate_date) AS first_date FROM dated GROUP BY ALL),
days AS (
  SELECT p.from_currency, p.to_currency, d::DATE AS day
  FROM pairs p, range(DATE '2018-01-01', DATE '2025-12-31' + 1, INTERVAL 1 DAY) t(d)
  WHERE d::DATE >= p.first_date)
SELECT d.from_currency, d.to_currency, d.day, r.rate, r.rate_date
FROM days d ASOF JOIN dated r
  ON d.from_currency = r.from_currency AND d.to_currency = r.to_currency AND d.day >= r.rate_date
"""
