"""Ledger audits and account-level ledgers: vouchers, cancellations, late lines,
trial balance, daily balances, year closing and an approximate profile.

Each aggregates the ledger once with partial (map-side) aggregation; per-account
results are bounded by accounts x days or accounts x years, not by postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded
from ledgerlens.functions.money import MONEY, amount, money_sum, zero
from ledgerlens.operators.calendar import (assign_bucket, bucket_bounds, containing_year,
                                           interval_years, year_cuts, years_overlapping)
from ledgerlens.operators.chart import PROFIT_AND_LOSS_ROOTS

CLOSING_VOUCHER = "Period Closing Voucher"


def voucher_balance_check(live: DataFrame) -> DataFrame:
    """Vouchers whose current non-cancelled lines do not balance.

    ``live``: current non-cancelled lines, valid or not. Columns: company,
    voucher_no, debit_total, credit_total, difference, lines.
    """
    v = live.groupBy("company", "voucher_no").agg(
        money_sum(amount("debit")).alias("debit_total"),
        money_sum(amount("credit")).alias("credit_total"),
        F.count(F.lit(1)).alias("lines"))
    return (v.where(F.col("debit_total") != F.col("credit_total"))
            .select("company", "voucher_no", "debit_total", "credit_total",
                    (F.col("debit_total") - F.col("credit_total")).cast(MONEY).alias("difference"),
                    "lines"))


def cancelled_voucher_audit(current: DataFrame) -> DataFrame:
    """Vouchers with cancelled current lines, whether their reversals net them to zero.

    ``current``: current versions, cancelled ones kept. Columns: company, voucher_no,
    flagged_lines, net, cancelled_at, open_lines.
    """
    flagged = F.col("is_cancelled")
    v = current.groupBy("company", "voucher_no").agg(
        F.sum(flagged.cast("int")).cast("bigint").alias("flagged_lines"),
        F.sum(F.when(flagged, amount("debit") - amount("credit"))).cast(MONEY).alias("net"),
        F.max(F.when(flagged, F.col("modified"))).alias("cancelled_at"),
        F.sum((~flagged).cast("int")).cast("bigint").alias("open_lines"))
    return v.where(F.col("flagged_lines") > 0)


def late_postings(clean: DataFrame, years: DataFrame) -> DataFrame:
    """Clean lines written after the end of the fiscal year they post into.

    Columns: entry_id, company, posting_date, fiscal_year, created_at, days_late.
    """
    located = containing_year(clean.select("entry_id", "company", "posting_date", "created_at"),
                              years)
    days = F.datediff(F.to_date("created_at"), F.col("year_end_date"))
    return (located.where(F.col("fiscal_year").isNotNull() & (days > 0))
            .select("entry_id", "company", "posting_date", "fiscal_year", "created_at",
                    days.cast("int").alias("days_late")))


def _year_buckets(clean: DataFrame, years: DataFrame, keys: list[str], values: dict):
    """Sum ``values`` per keys and fiscal-year bucket: returns (sums, year→bucket map)."""
    cuts = year_cuts(years)
    bounded = assign_bucket(clean, cuts, keep_after_last=True)
    sums = bounded.groupBy(*keys, "bucket").agg(*[v.alias(k) for k, v in values.items()])
    return sums, interval_years(years, bucket_bounds(cuts))


def trial_balance(clean: DataFrame, years: DataFrame, accounts: DataFrame,
                  first: dt.date, last: dt.date) -> DataFrame:
    """Opening, debits, credits and closing per company, account and fiscal year.

    ``accounts``: reachable non-group accounts (company, account). Years are those
    overlapping ``first``..``last``. Columns: company, account, fiscal_year, opening,
    debit, credit, closing.
    """
    years = years_overlapping(years, first, last)
    sums, year_map = _year_buckets(
        clean.select("company", "account", "posting_date", "debit", "credit"), years,
        ["company", "account"],
        {"debit": F.sum("debit"), "credit": F.sum("credit")})
    per_year = (sums.join(year_map, ["company", "bucket"])
                .groupBy("company", "account", "fiscal_year")
                .agg(F.sum(F.when(~F.col("inside"), F.col("debit") - F.col("credit")))
                     .alias("_open"),
                     F.sum(F.when(F.col("inside"), F.col("debit"))).alias("_d"),
                     F.sum(F.when(F.col("inside"), F.col("credit"))).alias("_c")))
    grid = accounts.join(years.select("company", "fiscal_year").distinct(), "company")
    out = grid.join(per_year, ["company", "account", "fiscal_year"], "left")
    o, d, c = (F.coalesce(x, zero()).cast(MONEY) for x in ("_open", "_d", "_c"))
    return out.select("company", "account", "fiscal_year", o.alias("opening"), d.alias("debit"),
                      c.alias("credit"), (o + d - c).cast(MONEY).alias("closing"))


def daily_account_balances(clean: DataFrame) -> DataFrame:
    """Running balance of each account on the days it moves.

    The window runs per account over its days, after the daily aggregation, so a busy
    account contributes one row per day. Columns: company, account, posting_date,
    day_net, balance, lines.
    """
    daily = clean.groupBy("company", "account", "posting_date").agg(
        F.sum(F.col("debit") - F.col("credit")).cast(MONEY).alias("day_net"),
        F.count(F.lit(1)).alias("lines"))
    w = (Window.partitionBy("company", "account").orderBy("posting_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("company", "account", "posting_date", "day_net",
                        F.sum("day_net").over(w).cast(MONEY).alias("balance"), "lines")


def fiscal_year_closing_status(clean: DataFrame, nodes: DataFrame, years: DataFrame,
                               first: dt.date, last: dt.date) -> DataFrame:
    """Per company and fiscal year: profit (credit - debit on income and expense accounts,
    closing vouchers excluded) and whether a closing voucher is dated on the year end.

    Columns: company, fiscal_year, pl_net, closed.
    """
    years = years_overlapping(years, first, last)
    pl = nodes.where(F.col("root_type").isin(*PROFIT_AND_LOSS_ROOTS)).select(
        "company", "account", F.lit(True).alias("_pl"))
    closing = F.col("voucher_type") == CLOSING_VOUCHER
    daily = (clean.join(broadcast_if_bounded(pl), ["company", "account"], "left")
             .groupBy("company", "posting_date")
             .agg(F.sum(F.when(F.col("_pl").isNotNull() & ~closing,
                               F.col("credit") - F.col("debit"))).alias("_pl_net"),
                  F.max(closing).alias("_closing")))
    y = years.select("company", "fiscal_year", "year_start_date", "year_end_date")
    joined = y.join(daily, (y.company == daily.company) &
                    (daily.posting_date >= y.year_start_date) &
                    (daily.posting_date <= y.year_end_date), "left")
    return (joined.groupBy(y.company, y.fiscal_year)
            .agg(F.coalesce(F.sum("_pl_net"), zero()).cast(MONEY).alias("pl_net"),
                 F.coalesce(F.max(F.when(daily.posting_date == y.year_end_date,
                                         F.col("_closing"))), F.lit(False)).alias("closed"))
            .select(y.company.alias("company"), "fiscal_year", "pl_net", "closed"))


def ledger_profile_approx(clean: DataFrame, relative_error: float = 0.01,
                          quantile_accuracy: int = 10_000) -> DataFrame:
    """Per company and posting year: exact line count, approximate distinct vouchers and
    parties, and approximate median and 99th percentile of debit + credit.

    Sketches merge map-side, so a busy company never gathers its lines in one task.
    Columns: company, posting_year, lines, vouchers, parties, amount_p50, amount_p99.
    """
    amt = (F.col("debit") + F.col("credit")).cast("double")
    q = F.percentile_approx(amt, [0.5, 0.99], quantile_accuracy)
    out = (clean.withColumn("posting_year", F.year("posting_date").cast("int"))
           .groupBy("company", "posting_year")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.approx_count_distinct("voucher_no", relative_error).alias("vouchers"),
                F.approx_count_distinct("party", relative_error).alias("parties"),
                q.alias("_q")))
    return out.select("company", "posting_year", "lines", "vouchers", "parties",
                      F.col("_q")[0].alias("amount_p50"), F.col("_q")[1].alias("amount_p99"))


def fiscal_year_validation(years: DataFrame) -> DataFrame:
    """Repeated, overlapping, missing (gap) and backwards fiscal years per company.

    ``years``: each company's non-disabled years before de-duplication (company,
    fiscal_year, year_start_date, year_end_date, copies). Columns: company,
    fiscal_year, problem.
    """
    repeated = years.where(F.col("copies") > 1).select(
        "company", "fiscal_year", F.lit("repeated").alias("problem"))
    bad_range = years.where(F.col("year_end_date") < F.col("year_start_date")).select(
        "company", "fiscal_year", F.lit("bad_range").alias("problem"))
    # A year that ends before it starts has no days to overlap or to leave a gap around.
    distinct = (years.where(F.col("year_end_date") >= F.col("year_start_date"))
                .select("company", "fiscal_year", "year_start_date", "year_end_date").distinct())
    # Sorted by start, a year overlaps another exactly when it starts on or before the
    # latest end among the years before it, or the next year starts on or before its end.
    w = Window.partitionBy("company").orderBy("year_start_date", "year_end_date", "fiscal_year")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ordered = (distinct
               .withColumn("_prev_reach", F.max("year_end_date").over(before))
               .withColumn("_last", F.max(F.struct("year_end_date", "year_start_date", "fiscal_year")).over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_next_start", F.lead("year_start_date").over(w)))
    overlap = ordered.where((F.col("year_start_date") <= F.col("_prev_reach")) |
                            (F.col("_next_start") <= F.col("year_end_date"))).select(
        "company", "fiscal_year", F.lit("overlap").alias("problem"))
    # The year before a gap is the one that ends last, whichever starts last.
    gap = ordered.where(F.col("_next_start") > F.date_add("_last.year_end_date", 1)).select(
        "company", F.col("_last.fiscal_year").alias("fiscal_year"), F.lit("gap").alias("problem"))
    return repeated.unionByName(overlap).unionByName(gap).unionByName(bad_range).distinct()


def ledger_control_totals(lines: DataFrame) -> DataFrame:
    """Control totals of a ledger: postings, total debit and credit, accounts used and
    the date range. One row."""
    return lines.agg(
        F.count(F.lit(1)).alias("postings"),
        money_sum("debit").alias("total_debit"), money_sum("credit").alias("total_credit"),
        F.count_distinct("account").alias("accounts"),
        F.min("posting_date").alias("first_date"), F.max("posting_date").alias("last_date"),
    )
