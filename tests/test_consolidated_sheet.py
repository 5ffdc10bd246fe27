"""Group balance sheets: merged accounts worked by hand, and totals beside the group summary."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.plans.consolidation import consolidated_balance_sheet, consolidated_summary
from ledgerlens.sources.tables import read_tables
from ledgerlens.spec import ReportRequest
from tests.builders import account, calendar_years, company, posting, tables

TOP, SUB = "Top Co.", "Sub Co."


def group_tables(spark, rates):
    """Number 11 stands for cash in both companies; in Sub Co. one account of that number lies below another."""
    chart = [account(TOP, "1 Assets", None, "Asset", True), account(TOP, "11 Cash", "1 Assets", "Asset", False),
             account(TOP, "2 Loans", None, "Liability", False),
             account(SUB, "1 Assets", None, "Asset", True), account(SUB, "11 Cash", "1 Assets", "Asset", True),
             account(SUB, "11 Till", "11 Cash", "Asset", False), account(SUB, "12 Land", "1 Assets", "Asset", False)]
    gl = [posting(TOP, "11 Cash", "2023-02-01", debit=100), posting(TOP, "2 Loans", "2023-02-01", credit=60),
          posting(SUB, "11 Till", "2023-03-01", debit="1.01"), posting(SUB, "12 Land", "2022-03-01", debit=10),
          posting(SUB, "12 Land", "2024-01-01", debit=999)]
    return tables(spark, gl, chart, [company(TOP, is_group=True), company(SUB, currency="USD", parent=TOP)],
                  calendar_years(None, 2022, 2024), rates)


RATE = dict(rate_id="r", rate_date=dt.date(2023, 1, 2), from_currency="USD", to_currency="PHP",
            exchange_rate=Decimal("50.5"), for_buying=True, for_selling=True)
YEAR = ReportRequest(first_year=2023, last_year=2023)


def test_hand_worked(spark):
    found = consolidated_balance_sheet(group_tables(spark, [RATE]), YEAR).collect()
    assert {(r.row_kind, r.root_type, r.account_number): (r.members, r.amount) for r in found} == {
        ("account", "Asset", "1"): (2, Decimal("656.01")), ("account", "Asset", "11"): (2, Decimal("151.01")),
        ("account", "Asset", "12"): (1, 505), ("account", "Liability", "2"): (1, 60),
        ("section_total", "Asset", None): (2, Decimal("656.01")), ("section_total", "Liability", None): (2, 60),
        ("provisional", None, None): (2, Decimal("596.01")), ("total_credit", None, None): (2, Decimal("656.01"))}
    assert len(found) == 8 and {(r.group_company, r.period_idx, r.currency) for r in found} == {(TOP, 1, "PHP")}


def test_a_member_without_a_rate_is_an_error(spark):
    with pytest.raises(ValueError, match="Sub Co."):
        consolidated_balance_sheet(group_tables(spark, []), YEAR)


def test_totals_match_the_group_summary(spark, odd_dir):
    """They may differ by the rounding of single accounts."""
    t, request = read_tables(spark, odd_dir), ReportRequest()
    totals = defaultdict(Decimal)
    for r in consolidated_balance_sheet(t, request).where("account_number IS NULL").collect():
        totals[r.group_company, r.period_idx, r.root_type or r.row_kind] = r.amount
    summary = consolidated_summary(t, request).collect()
    assert summary
    for r in summary:
        for kind, value in ("Asset", r.asset), ("Liability", r.liability), ("Equity", r.equity), ("provisional", r.profit):
            assert abs(totals[r.group_company, r.period_idx, kind] - value) < 3
