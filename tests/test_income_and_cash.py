"""Income, cash flow, tax listing, closing entries and dimensions, worked out by hand."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens import jobs
from ledgerlens.plans.dimensions import balance_sheet_by_dimension
from ledgerlens.plans.income import income_statement, income_statement_check
from ledgerlens.plans.vouchers import cash_flow_statement, sales_purchase_summary
from ledgerlens.plans.year_end import closing_entries
from ledgerlens.sources.tables import read_tables
from ledgerlens.spec import ReportRequest
from tests.builders import account, calendar_years, company, posting, tables

SHOP, BARE = "Shop Co.", "Bare Co."
YEARS = ReportRequest(first_year=2022, last_year=2023)


def entry(number, day, *lines, kind="Journal Entry", **extra):
    """A voucher: (account, debit less credit) lines."""
    return [posting(SHOP, name, day, debit=max(net, 0), credit=max(-net, 0), voucher_no=number, voucher_type=kind,
                    **extra) for name, net in lines]


@pytest.fixture(scope="module")
def shop(spark):
    def typed(name, parent, root, kind):
        return account(SHOP, name, parent, root, False) | {"account_type": kind}

    chart = [account(SHOP, "1 Assets", None, "Asset", True), typed("11 Till", "1 Assets", "Asset", "Cash"),
             typed("12 Bank", "1 Assets", "Asset", "Bank"), typed("13 Debtors", "1 Assets", "Asset", "Receivable"),
             typed("21 Creditors", None, "Liability", "Payable"), typed("22 VAT", None, "Liability", "Tax"),
             account(SHOP, "3220 Retained", None, "Equity", False),
             account(SHOP, "4 Income", None, "Income", True), account(SHOP, "41 Sales", "4 Income", "Income", False),
             account(SHOP, "5 Expense", None, "Expense", True), account(SHOP, "51 Rent", "5 Expense", "Expense", False),
             account(BARE, "4 Fees", None, "Income", False)]
    gl = [*entry("S1", "2022-02-01", ("13 Debtors", 112), ("22 VAT", -12), ("41 Sales", -100), kind="Sales Invoice",
                 party="Ana", branch="North"),
          *entry("S2", "2022-03-31", ("13 Debtors", 50), ("41 Sales", -50), kind="Sales Invoice", party="Ana"),
          *entry("P1", "2022-04-01", ("51 Rent", 30), ("22 VAT", 3), ("21 Creditors", -33), kind="Purchase Invoice"),
          *entry("R1", "2022-05-01", ("11 Till", 112), ("13 Debtors", -112), party="Ana", branch="North"),
          *entry("M1", "2022-06-01", ("12 Bank", 100), ("11 Till", -100)),
          *entry("C1", "2022-12-31", ("41 Sales", 150), ("51 Rent", -30), ("3220 Retained", -120),
                 kind="Period Closing Voucher"),
          *entry("E1", "2023-01-05", ("51 Rent", 40), ("12 Bank", -40), finance_book=None),
          *entry("X1", "2023-02-01", ("12 Bank", 5)),
          *entry("Q1", "2023-02-02", ("9 Unknown", 7), ("12 Bank", -7))]
    return tables(spark, gl, chart, [company(SHOP), company(BARE)], calendar_years(None, 2022, 2023))


def test_income_statement(shop):
    found = {(r.company, r.period_idx, r.row_kind, r.account or r.root_type): (r.amount, r.total)
             for r in income_statement(shop, YEARS).collect()}
    rows = {("account", "4 Income"): (150, 0), ("account", "41 Sales"): (150, 0), ("account", "5 Expense"): (30, 40),
            ("account", "51 Rent"): (30, 40), ("section_total", "Income"): (150, 0), ("section_total", "Expense"): (30, 40),
            ("net_profit", None): (120, -40)}
    want = {(SHOP, k + 1, *row): (amounts[k], sum(amounts)) for row, amounts in rows.items() for k in (0, 1)}
    want |= {(BARE, k, *row): (0, 0) for k in (1, 2)
             for row in (("account", "4 Fees"), ("section_total", "Income"), ("net_profit", None))}
    assert found == want


def test_income_statement_check(shop):
    found = sorted(map(tuple, income_statement_check(shop, YEARS).collect()))
    # The closing voucher takes the profit of 2022 out of income and expense.
    assert found == [(SHOP, 1, 0, 0, 0, 0, 0, 0, 0, 0), (SHOP, 2, 0, 40, -42, -2, 5, 1, 7, 1)]


def test_cash_flows(shop):
    found = {(r.period_idx, r.row_kind, r.account): r.amount for r in cash_flow_statement(shop, YEARS).where(
        f"company = '{SHOP}'").collect()}
    assert found == {
        (1, "opening", None): 0, (1, "flow", "13 Debtors"): 112, (1, "closing", None): 112, (1, "unexplained", None): 0,
        (2, "opening", None): 112, (2, "flow", "51 Rent"): -40, (2, "closing", None): 70, (2, "unexplained", None): -2}
    assert cash_flow_statement(shop, YEARS).where(f"company = '{BARE}' AND amount = 0").count() == 6


def test_sales_and_purchases(shop):
    quarters = ReportRequest(first_year=2022, last_year=2022, periodicity="Quarterly")
    found = {(r.company, r.period_idx, r.voucher_type, r.party): (r.taxable, r.tax, r.gross, r.invoices)
             for r in sales_purchase_summary(shop, quarters).collect()}
    assert found == {(SHOP, 1, "Sales Invoice", "Ana"): (150, 12, 162, 2),
                     (SHOP, 2, "Purchase Invoice", None): (30, 3, 33, 1)}


def test_closing_entries(spark, shop, caplog):
    found = closing_entries(shop, dt.date(2018, 1, 1), dt.date(2023, 12, 31)).collect()
    end = dt.date(2023, 12, 31)
    assert sorted(map(tuple, found)) == [(SHOP, "2023", end, None, "3220 Retained", 40, 0),
                                         (SHOP, "2023", end, None, "51 Rent", 0, 40)]
    assert BARE in caplog.text and SHOP not in caplog.text
    closed = [posting(r.company, r.account, str(r.posting_date), r.debit, r.credit) for r in found]
    again = shop.with_(gl=shop.gl.unionByName(spark.createDataFrame(
        [tuple(p.get(c) for c in shop.gl.columns) for p in closed], shop.gl.schema)))
    assert closing_entries(again, dt.date(2018, 1, 1), end).isEmpty()


def test_dimensions(shop):
    found = balance_sheet_by_dimension(shop, YEARS)
    north = {(r.row_kind, r.root_type, r.account): r.amount for r in found.where(
        "dimensions = 'branch' AND branch = 'North' AND period_idx = 1").collect()}
    assert north == {
        ("account", "Asset", "1 Assets"): 112, ("account", "Asset", "11 Till"): 112, ("account", "Asset", "13 Debtors"): 0,
        ("account", "Liability", "22 VAT"): 12, ("section_total", "Asset", None): 112,
        ("section_total", "Liability", None): 12, ("section_total", "Equity", None): 0,
        ("provisional", None, None): 100, ("total_credit", None, None): 112}


def test_dimensions_add_up_to_the_balance_sheet(spark, odd_dir):
    sheet = {(r.company, r.period_idx, r.row_kind, r.root_type, r.account): r.amount
             for r in jobs.balance_sheet(spark, odd_dir).collect()}
    sums = defaultdict(lambda: defaultdict(Decimal))
    for r in jobs.balance_sheet_by_dimension(spark, odd_dir).collect():
        sums[r.dimensions][r.company, r.period_idx, r.row_kind, r.root_type, r.account] += r.amount
    assert len(sums) == 8
    for found in sums.values():
        assert found.keys() <= sheet.keys()
        assert all(amount == found.get(line, 0) for line, amount in sheet.items())


def test_laws_on_dirty_tables(spark, odd_dir):
    """Lines on accounts under a root without a type are in neither profit."""
    untyped = read_tables(spark, odd_dir).nodes().where("depth = 0 AND root_type IS NULL OR root_type NOT IN "
                                                        "('Asset', 'Liability', 'Equity', 'Income', 'Expense')")
    checks = jobs.income_statement_check(spark, odd_dir).join(untyped, "company", "left_anti")
    assert checks.count() and checks.where("difference <> unbalanced - quarantined").isEmpty()
    assert jobs.income_statement(spark, odd_dir).groupBy("company", "period_idx", "row_kind", "root_type", "account").count(
        ).where("count > 1").isEmpty()
