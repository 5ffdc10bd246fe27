"""Closing entries that move a fiscal year's profit or loss to retained earnings."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.functions.money import MONEY, money_sum, zero
from ledgerlens.operators.calendar import containing_year, years_overlapping
from ledgerlens.operators.chart import PROFIT_AND_LOSS_ROOTS
from ledgerlens.sources.ledger import clean_lines
from ledgerlens.sources.tables import Tables

RETAINED_EARNINGS = "3220"
log = logging.getLogger(__name__)


def retained_earnings_accounts(tables: Tables, number: str = RETAINED_EARNINGS) -> DataFrame:
    """The account that takes each company's profit, NULL where not exactly one has the number: company, retained."""
    numbered = tables.chart.where(F.col("account_number") == number).select("company", "account").distinct().join(
        tables.nodes().where("NOT is_group").select("company", "account"), ["company", "account"], "left_semi")
    one = numbered.groupBy("company").agg(F.min("account").alias("retained"), F.count(F.lit(1)).alias("n")).where("n = 1")
    return tables.companies.select("company").distinct().join(one.drop("n"), "company", "left")


def closing_entries(tables: Tables, first: dt.date, last: dt.date, number: str = RETAINED_EARNINGS) -> DataFrame:
    """Rows that reverse every income and expense account of each year ended by ``last``.

    Each finance book closes on its own, and what its rows don't balance goes to retained earnings.
    Earlier closing vouchers count, so a year already closed gives no rows. Companies without exactly
    one account for retained earnings get no rows; a warning names them.
    """
    years = years_overlapping(tables.years(), first, last)
    lines = containing_year(clean_lines(tables, ["company", "account", "posting_date", "finance_book"]), years)
    profit = tables.nodes().where(F.col("root_type").isin(*PROFIT_AND_LOSS_ROOTS)).select("company", "account")
    year = ["company", "fiscal_year", F.col("year_end_date").alias("posting_date"), "finance_book"]
    nets = (lines.where(F.col("year_end_date") <= F.lit(last)).drop("posting_date")
            .groupBy(*year, "account").agg(money_sum("net").alias("net")).where("net <> 0")
            .join(profit, ["company", "account"], "left_semi"))
    accounts = materialize(retained_earnings_accounts(tables, number))
    missing = sorted(r.company for r in accounts.where("retained IS NULL").collect())
    if missing:
        log.warning("No closing entries without exactly one account numbered %s: %s", number, ", ".join(missing))
    nets = materialize(nets.join(accounts.where("retained IS NOT NULL"), "company"))
    keys = ["company", "fiscal_year", "posting_date", "finance_book"]
    balance = nets.groupBy(*keys, F.col("retained").alias("account")).agg((-F.sum("net")).alias("net")).where("net <> 0")

    def above_zero(amount: Column) -> Column:
        return F.greatest(amount, zero()).cast(MONEY)

    return nets.select(*keys, "account", "net").unionByName(balance).select(
        *keys, "account", above_zero(-F.col("net")).alias("debit"), above_zero(F.col("net")).alias("credit"))
