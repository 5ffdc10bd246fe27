"""Ageing by party against paying charges one by one."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.balances import request_lines
from ledgerlens.operators.calendar import request_periods
from ledgerlens.plans.ageing import AGES, party_ageing
from ledgerlens.sources.tables import read_tables
from ledgerlens.spec import ReportRequest
from tests.builders import account, calendar_years, company, posting, tables

CO = "Ageing Co."
CHART = [account(CO, "1 Debtors", None, "Asset", False) | {"account_type": "Receivable"},
         account(CO, "2 Creditors", None, "Liability", False) | {"account_type": "Payable"},
         account(CO, "3 Cash", None, "Asset", False) | {"account_type": "Cash"}]
YEAR = ReportRequest(first_year=2023, last_year=2024)


def ages(row):
    return [row[name] for name in AGES]


def test_hand_worked(spark):
    def sale(day, amount, party="Ann", **extra):
        return posting(CO, "1 Debtors", day, debit=amount, party_type="Customer", party=party, **extra)

    def receipt(day, amount, party="Ann"):
        return posting(CO, "1 Debtors", day, credit=amount, party_type="Customer", party=party)

    gl = [sale("2023-08-01", 100), sale("2023-11-01", 50), sale("2023-12-20", 30), receipt("2023-09-01", 120),
          receipt("2024-05-01", 90),
          # Paid in advance, then charged less than that.
          receipt("2023-02-01", 40, "Bob"), sale("2023-03-01", 25, "Bob"),
          # A negative debit is a settlement; a line in a book that isn't reported doesn't count.
          sale("2023-12-01", 10, None), sale("2023-12-02", -4, None), sale("2023-12-03", 99, "Cy", finance_book="Tax"),
          posting(CO, "2 Creditors", "2023-10-02", credit=70, party_type="Supplier", party="Ann"),
          posting(CO, "3 Cash", "2023-10-02", debit=70, party="Ann")]
    t = tables(spark, gl, CHART, [company(CO)], calendar_years(CO, 2023, 2024))
    found = {(r.period_idx, r.account_type, r.party): (r.balance, ages(r), r.unapplied)
             for r in party_ageing(t, YEAR).collect()}
    assert found == {
        (1, "Receivable", "Ann"): (60, [30, 30, 0, 0], 0), (2, "Receivable", "Ann"): (-30, [0, 0, 0, 0], 30),
        (1, "Receivable", "Bob"): (-15, [0, 0, 0, 0], 15), (2, "Receivable", "Bob"): (-15, [0, 0, 0, 0], 15),
        (1, "Receivable", None): (6, [6, 0, 0, 0], 0), (2, "Receivable", None): (6, [0, 0, 0, 6], 0),
        (1, "Payable", "Ann"): (70, [0, 0, 70, 0], 0), (2, "Payable", "Ann"): (70, [0, 0, 0, 70], 0)}


def test_equals_paying_charges_one_by_one(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    request = ReportRequest()
    types = {(r.company, r.account): r.account_type for r in t.chart.collect()}
    lines, ends = defaultdict(list), defaultdict(list)
    for r in request_periods(t.companies, t.fiscal_years, request).collect():
        ends[r.company].append((r.period_idx, r.to_date))
    wanted = request_lines(t, request, ("party_type", "party"))
    for r in wanted.select("company", "account", "posting_date", "debit", "credit", "party_type", "party").collect():
        kind = types[r.company, r.account]
        if kind in ("Receivable", "Payable"):
            value = (r.debit - r.credit) * (1 if kind == "Receivable" else -1)
            lines[r.company, kind, r.party_type, r.party].append((r.posting_date, value))
    want = {}
    for (co, *party), rows in lines.items():
        for idx, end in ends[co]:
            mine = sorted(row for row in rows if row[0] <= end)
            paid, open_ = -sum(v for _, v in mine if v < 0), [Decimal(0)] * 4
            for day, charge in mine:
                used = min(paid, max(charge, 0))
                paid -= used
                open_[min(3, max(0, ((end - day).days - 1) // 30))] += max(charge, 0) - used
            if mine:
                want[co, idx, *party] = (*open_, paid, sum(v for _, v in mine))
    got = party_ageing(t, request).collect()
    assert len(got) == len(want) > 1000
    assert {(r.company, r.period_idx, r.account_type, r.party_type, r.party): (*ages(r), r.unapplied, r.balance)
            for r in got} == want


def test_no_lines(spark):
    t = tables(spark, [], CHART, [company(CO)], calendar_years(CO, 2023, 2024))
    assert party_ageing(t, YEAR).where(F.lit(True)).count() == 0
