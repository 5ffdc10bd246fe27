"""Open balances of customers and suppliers at each period end, by age.

Settlements pay a party's oldest charges first. Lay a party's charges end to end by date, and its
settlements likewise: what both cover is paid. So a running sum of charges says how much of each
day's charges is still open, without matching single lines. Lines are summed by party and day first;
a busy party has at most one row for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded
from ledgerlens.functions.money import MONEY, money_sum, zero
from ledgerlens.operators.balances import request_lines
from ledgerlens.operators.calendar import request_periods
from ledgerlens.sources.tables import Tables
from ledgerlens.spec import ReportRequest

PARTY = ["company", "account_type", "party_type", "party"]
# First and last age in days of each column; the last one is open.
AGES = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, None)}


def party_days(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Charges and settlements of every party and day, from lines on receivable and payable accounts.

    Receivables are charged by debits, payables by credits. Columns: company, account_type,
    party_type, party, posting_date, charged, settled (both 0 or more).
    """
    accounts = chart.where(F.col("account_type").isin("Receivable", "Payable")).select(
        "company", "account", "account_type")
    value = (F.col("debit") - F.col("credit")) * F.when(F.col("account_type") == "Receivable", 1).otherwise(-1)
    return (lines.join(broadcast_if_bounded(accounts), ["company", "account"]).withColumn("value", value)
            .groupBy(*PARTY, "posting_date")
            .agg(money_sum(F.greatest("value", zero())).alias("charged"),
                 money_sum(F.greatest(-F.col("value"), zero())).alias("settled")))


def party_ageing(tables: Tables, request: ReportRequest) -> DataFrame:
    """What each party owes or is owed at each period end, split by the age of its open charges.

    Columns: company, period_idx, account_type, party_type, party, balance (charges less
    settlements), days_0_30, days_31_60, days_61_90, days_over_90, unapplied (settlements beyond all
    charges). A NULL party is one of its own. Parties appear from their first line on.
    """
    periods = request_periods(tables.companies, tables.fiscal_years, request, tables.years()).select(
        "company", "period_idx", "to_date")
    days = party_days(request_lines(tables, request, ("party_type", "party")), tables.chart)
    party = ["period_idx", *PARTY]
    so_far = Window.partitionBy(*party).orderBy("posting_date")
    known = (days.join(broadcast_if_bounded(periods), "company").where(F.col("posting_date") <= F.col("to_date"))
             .withColumns({"reach": F.sum("charged").over(so_far), "paid": F.sum("settled").over(Window.partitionBy(*party))}))
    left = F.least("charged", F.greatest(F.col("reach") - F.col("paid"), zero()))
    age = F.date_diff("to_date", "posting_date")

    def aged(first: int, last: int | None) -> Column:
        return money_sum(F.when((age >= first) & (age <= last if last is not None else F.lit(True)), left).otherwise(zero()))

    balance = F.sum("charged") - F.sum("settled")
    return known.groupBy(*party).agg(
        balance.cast(MONEY).alias("balance"), *[aged(*days).alias(name) for name, days in AGES.items()],
        F.greatest(-balance, zero()).cast(MONEY).alias("unapplied")).select(
        "company", "period_idx", *PARTY[1:], "balance", *AGES, "unapplied")
