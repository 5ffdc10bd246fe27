"""Small hand-worked ledgers with known answers, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import closing, filters, summary
from ledgerlens.operators.balances import compute_balances, section_totals
from ledgerlens.plans import statement as st
from ledgerlens.sources import ledger
from ledgerlens.spec import ReportRequest
from tests.builders import account, calendar_years, company, posting, tables

CO = "Test Trading Co."


def two_invoice_tables(spark):
    chart = [
        account(CO, "1000 Assets", None, "Asset", True),
        account(CO, "1100 Current Assets", "1000 Assets", "Asset", True),
        account(CO, "1110 Debtors", "1100 Current Assets", "Asset", False),
        account(CO, "2000 Liabilities", None, "Liability", True),
        account(CO, "2100 Current Liabilities", "2000 Liabilities", "Liability", True),
        account(CO, "2110 Creditors", "2100 Current Liabilities", "Liability", False),
        account(CO, "3000 Equity", None, "Equity", True),
        account(CO, "4000 Income", None, "Income", True),
        account(CO, "4100 Sales", "4000 Income", "Income", False),
        account(CO, "5000 Expenses", None, "Expense", True),
        account(CO, "5100 Cost of Goods Sold", "5000 Expenses", "Expense", False),
    ]
    purchase = posting(CO, "5100 Cost of Goods Sold", "2024-06-30", debit=1000)
    gl = [
        purchase, dict(purchase),  # an exact repeat counts once
        posting(CO, "2110 Creditors", "2024-06-30", credit=1000),
        posting(CO, "1110 Debtors", "2024-06-30", debit=550),
        posting(CO, "4100 Sales", "2024-06-30", credit=550),
        # Odd lines that must not reach the statement:
        posting(CO, "1100 Current Assets", "2024-06-30", debit=77),       # group account
        posting(CO, "1110 debtors", "2024-06-30", debit=88),              # unknown (case)
        posting(CO, "1110 Debtors", "2024-06-30", debit=0, credit=None),  # zero amount
        posting("Nobody Inc.", "1110 Debtors", "2024-06-30", debit=5),    # unknown company
    ]
    cancelled = posting(CO, "1110 Debtors", "2024-06-30", debit=999)
    later = dict(cancelled, is_cancelled=True, modified=cancelled["modified"] + dt.timedelta(days=3))
    gl += [cancelled, later]
    return tables(spark, gl, chart, [company(CO)], calendar_years(CO, 2023, 2024))


def test_two_invoices(spark):
    t = two_invoice_tables(spark)
    req = ReportRequest(first_year=2024, last_year=2024)
    long = st.statement(t, req)
    amounts = {r["account"]: r["amount"] for r in long.where("row_kind = 'account'").collect()}
    assert amounts["2100 Current Liabilities"] == Decimal("1000.00")
    assert amounts["1100 Current Assets"] == Decimal("550.00")
    lines = {r["row_kind"]: r for r in long.where("account IS NULL AND root_type IS NULL").collect()}
    assert lines["provisional"]["amount"] == Decimal("-450.00")
    assert lines["total_credit"]["amount"] == Decimal("550.00")
    b = compute_balances(t, req)
    totals = section_totals(b)
    profit = closing.provisional_profit_loss(totals)
    rows = {r["label"]: r for r in summary.report_summary(totals, profit, b.periods, b.currency).collect()}
    assert rows["Provisional Profit / Loss (Credit)"]["indicator"] == "Red"
    prim = summary.primitive_summary(totals, profit, b.periods).collect()[0]["value"]
    assert prim == Decimal("-450.00")


def test_odd_lines_are_quarantined(spark):
    t = two_invoice_tables(spark)
    reasons = sorted(r["reason"] for r in ledger.quarantine(t).collect())
    assert reasons == ["group_account", "unknown_account", "unknown_company", "zero_amount"]
    clean = ledger.clean_lines(t)
    assert clean.count() == 4
    ids = {r["entry_id"] for r in clean.collect()} | {r["entry_id"] for r in ledger.quarantine(t).collect()}
    live = ledger.live_lines(t).select("entry_id").distinct().count()
    assert len(ids) == live


def boundary_tables(spark):
    def a(code, parent, rt, group, tag=None):
        return account(CO, code, parent, rt, group, tag)
    chart = [
        a("1000 Assets", None, "Asset", True), a("1100 Current Assets", "1000 Assets", "Asset", True),
        a("1110 Cash", "1100 Current Assets", "Asset", True, "SCHED 1"),
        a("1111 Bank", "1110 Cash", "Asset", False), a("1112 Till", "1110 Cash", "Asset", False),
        a("1120 Input VAT", "1100 Current Assets", "Asset", False),
        a("1130 Receivables", "1100 Current Assets", "Asset", True, "SCHED 2"),
        a("1131 Trade", "1130 Receivables", "Asset", True),
        a("1132 Customers", "1131 Trade", "Asset", False),
        a("1200 Fixed Assets", "1000 Assets", "Asset", True, "SCHED 10"),
        a("1210 Equipment", "1200 Fixed Assets", "Asset", False),
        a("2000 Liabilities", None, "Liability", True),
        a("2100 Payables", "2000 Liabilities", "Liability", True, "SCHED 11"),
        a("2110 Suppliers", "2100 Payables", "Liability", False),
        a("3000 Equity", None, "Equity", True), a("3100 Capital", "3000 Equity", "Equity", False),
    ]
    day = "2024-03-31"
    gl = [posting(CO, "1111 Bank", day, debit=200), posting(CO, "1112 Till", day, debit=100),
          posting(CO, "1120 Input VAT", day, debit=50), posting(CO, "1132 Customers", day, debit=350),
          posting(CO, "1210 Equipment", day, debit=300), posting(CO, "2110 Suppliers", day, credit=400),
          posting(CO, "3100 Capital", day, credit=500)]
    return tables(spark, gl, chart, [company(CO)], calendar_years(CO, 2024, 2024))


def _block_totals(rows):
    return {r["block_account"]: r["amount"] for r in rows if r["row_kind"] == "schedule_total"}


@pytest.mark.parametrize("level,kept", [(1, 8), (2, 12), (3, 17), (4, 20), (None, 21)])
def test_level_cut_keeps_amounts(spark, level, kept):
    t = boundary_tables(spark)
    long = st.statement(t, ReportRequest(first_year=2024, last_year=2024))
    cut = filters.level_filter(long, level)
    assert cut.count() == kept
    full = {(r["row_kind"], r["root_type"], r["account"]): r["amount"] for r in long.collect()}
    assert all(full[(r["row_kind"], r["root_type"], r["account"])] == r["amount"]
               for r in cut.collect())


def closing_tables(spark):
    chart = [account(CO, "1000 Assets", None, "Asset", True),
             account(CO, "1100 Cash", "1000 Assets", "Asset", False),
             account(CO, "2000 Liabilities", None, "Liability", True),
             account(CO, "2100 Loans", "2000 Liabilities", "Liability", False),
             account(CO, "3000 Equity", None, "Equity", True),
             account(CO, "3100 Capital", "3000 Equity", "Equity", False)]
    gl = [posting(CO, "1100 Cash", "2022-06-01", debit=800),
          posting(CO, "2100 Loans", "2022-06-01", credit=300),
          posting(CO, "3100 Capital", "2022-06-01", credit=440),
          posting(CO, "1100 Cash", "2023-12-31", debit=200),    # on the period end
          posting(CO, "2100 Loans", "2023-01-01", credit=100),  # on the period start
          posting(CO, "3100 Capital", "2023-07-01", credit=60),
          posting(CO, "1100 Cash", "2024-05-05", debit=500),
          posting(CO, "2100 Loans", "2024-05-05", credit=200)]
    return tables(spark, gl, chart, [company(CO)], calendar_years(CO, 2022, 2024))


def test_closing_lines_and_unclosed_split(spark):
    t = closing_tables(spark)
    req = ReportRequest(first_year=2023, last_year=2024, split_unclosed=True)
    long = st.statement(t, req).collect()
    by = {(r["row_kind"], r["period_idx"]): r for r in long if r["account"] is None}
    d = Decimal
    assert [by[("unclosed", p)]["amount"] for p in (1, 2)] == [d("60.00")] * 2
    assert by[("unclosed", 1)]["total"] == d("60.00")
    assert [by[("provisional", p)]["amount"] for p in (1, 2)] == [d("40.00"), d("340.00")]
    assert by[("provisional", 1)]["total"] == d("500.00")
    assert [by[("total_credit", p)]["amount"] for p in (1, 2)] == [d("1000.00"), d("1500.00")]
    order = sorted({(r["row_order"], r["row_kind"]) for r in long})
    assert [k for _, k in order][-3:] == ["unclosed", "provisional", "total_credit"]


def test_summary_accumulated_and_periodic(spark):
    t = closing_tables(spark)
    d = Decimal
    b = compute_balances(t, ReportRequest(first_year=2023, last_year=2024))
    totals = section_totals(b)
    profit = closing.provisional_profit_loss(totals)
    rows = {r["label"]: r["value"] for r in summary.report_summary(totals, profit, b.periods, b.currency).collect()}
    assert rows == {"Total Asset": d("1500.00"), "Total Liability": d("600.00"),
                    "Total Equity": d("500.00"), "Provisional Profit / Loss (Credit)": d("400.00")}
    assert summary.primitive_summary(totals, profit, b.periods).collect()[0]["value"] == d("1400.00")
    p = compute_balances(t, ReportRequest(first_year=2023, last_year=2024, accumulated_values=False))
    pt = section_totals(p)
    rows = {r["label"]: r for r in summary.report_summary_with_primitive(
        pt, closing.provisional_profit_loss(pt), p.periods, accumulated=False).collect()}
    assert rows["Total Asset"]["value"] == d("700.00")
    assert rows["Total Liability"]["value"] == d("300.00")
    assert rows["Total Equity"]["value"] == d("60.00")
    assert rows["Provisional Profit / Loss (Credit)"]["value"] == d("340.00")
    assert rows["Total Asset"]["chart_type"] == "bar"
