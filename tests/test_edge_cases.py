"""Edge cases of the statement built from small made-up ledgers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audits, calendar, filters
from ledgerlens.operators.balances import compute_balances
from ledgerlens.operators.chart import account_nodes
from ledgerlens.plans import statement as st, views
from ledgerlens.sources.schemas import CHART_ACCOUNTS
from ledgerlens.spec import ReportRequest
from tests.builders import account, calendar_years, company, frame, posting, tables

CO = "Edge Case Co."
NO_ASSETS = "No Assets Co."
REQ = ReportRequest(first_year=2024, last_year=2024)


def edge_tables(spark):
    chart = [
        account(CO, "1000 Assets", None, "Asset", True),
        account(CO, "1100 Receivables", "1000 Assets", "Asset", True),
        account(CO, "1110 North", "1100 Receivables", "Asset", False),
        account(CO, "1120 South", "1100 Receivables", "Asset", False),
        account(CO, "1200 Idle", "1000 Assets", "Asset", False),
        account(CO, "2000 Liabilities", None, "Liability", True),
        account(CO, "2100 Loans", "2000 Liabilities", "Liability", False),
        account(NO_ASSETS, "2000 Liabilities NA", None, "Liability", True),
        account(NO_ASSETS, "2100 Loans NA", "2000 Liabilities NA", "Liability", False),
    ]
    day = "2024-02-29"
    gl = [posting(CO, "1110 North", day, debit=250), posting(CO, "1120 South", day, credit=250),
          posting(CO, "1110 North", "2024-03-01", debit=75),
          posting(CO, "2100 Loans", "2024-03-01", credit=75),
          posting(NO_ASSETS, "2100 Loans NA", day, credit=10)]
    years = calendar_years(CO, 2024, 2024) + calendar_years(NO_ASSETS, 2024, 2024)
    return tables(spark, gl, chart, [company(CO), company(NO_ASSETS, currency="EUR")], years)


def test_zero_profit_line_has_no_label(spark):
    long = st.statement(edge_tables(spark), REQ).where(f"company = '{CO}'")
    line = long.where("row_kind = 'provisional'").collect()
    assert len(line) == 1 and line[0]["amount"] == 0 and line[0]["account_name"] is None


def test_company_without_assets_has_no_closing_lines(spark):
    long = st.statement(edge_tables(spark), REQ).where(f"company = '{NO_ASSETS}'")
    kinds = {r["row_kind"] for r in long.collect()}
    assert kinds == {"account", "section_total"}


def test_cancelling_children_keep_their_group(spark):
    t = edge_tables(spark)
    b = compute_balances(t, REQ)
    long = st.statement(t, REQ, balances=b)
    kept = {r["account"] for r in filters.zero_row_filter(long, b.closure).collect()}
    assert {"1100 Receivables", "1110 North", "1120 South"} <= kept
    assert "1200 Idle" not in kept


def test_trees_beyond_the_limits_of_recursion(spark):
    """A chain of 9 accounts under limits of 4 levels and 4 rows."""
    chain = [account("Deep", f"{k} A", f"{k - 1} A" if k else None, "Asset", k < 8) for k in range(9)]
    for limit in ("Level", "Row"):
        spark.conf.set(f"spark.sql.cteRecursion{limit}Limit", "4")
    nodes = account_nodes(frame(spark, CHART_ACCOUNTS, chain))
    assert nodes.agg(F.max("depth"), F.count("*")).first() == (8, 9)


def _years(*rows):
    return [dict(fiscal_year=name, company=None, year_start_date=dt.date.fromisoformat(start),
                 year_end_date=dt.date.fromisoformat(end), is_short_year=False, disabled=False)
            for name, start, end in rows]


def test_periods_of_one_start_go_by_their_end(spark):
    years = _years(("A long", "2021-01-01", "2021-12-31"), ("B short", "2021-01-01", "2021-06-30"))
    t = tables(spark, [], [], [company(CO)], years)
    periods = calendar.request_periods(t.companies, t.fiscal_years, ReportRequest(first_year=2021, last_year=2021))
    assert {r.period_key: r.period_idx for r in periods.collect()} == {"B short": 1, "A long": 2}


def test_pivot_lists_later_periods(spark):
    years = _years(*[(f"{y}{n}", f"{y}-01-01", f"{y}-12-31") for y in (2021, 2022) for n in "ab"])
    chart = [account(CO, "1 Cash", None, "Asset", False)]
    gl = [posting(CO, "1 Cash", "2021-05-01", debit=10), posting(CO, "1 Cash", "2022-05-01", debit=5)]
    t = tables(spark, gl, chart, [company(CO)], years)
    request = ReportRequest(first_year=2021, last_year=2022)
    b = compute_balances(t, request)
    row = views.period_pivot(st.statement(t, request, balances=b), b.periods).where("row_kind = 'account'").first()
    assert (row.p1, row.p2, row.p3, row.further, row.total) == (10, 10, 15, [15], 50)
    assert row.period_keys == ["2021a", "2021b", "2022a", "2022b"]


def test_unclosed_rows_without_assets(spark):
    chart = [account(CO, "2 Loans", None, "Liability", False)]
    t = tables(spark, [posting(CO, "2 Loans", "2020-03-01", credit=70)], chart, [company(CO)],
               calendar_years(CO, 2020, 2021))
    long = st.statement(t, ReportRequest(first_year=2021, last_year=2021, split_unclosed=True))
    assert {(r.row_kind, r.amount, r.total) for r in long.where("account IS NULL").collect()} == {
        ("section_total", 70, 70), ("unclosed", -70, -70)}


def test_gap_belongs_to_the_year_that_ends_last(spark):
    years = _years(("2020-2022", "2020-01-01", "2022-12-31"), ("2021", "2021-01-01", "2021-12-31"),
                   ("2024", "2024-01-01", "2024-12-31"))
    t = tables(spark, [], [], [company(CO)], years)
    found = audits.fiscal_year_validation(calendar.company_fiscal_year_rows(t.companies, t.fiscal_years))
    assert {(r.fiscal_year, r.problem) for r in found.collect()} == {
        ("2020-2022", "overlap"), ("2021", "overlap"), ("2020-2022", "gap")}
