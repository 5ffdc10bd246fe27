"""Account balances from the ledger: the single large aggregation of every report.

Lines are bucketed by date against each company's cut dates and summed by
(company, account, bucket) with map-side partial aggregation, so a very busy
account collapses to one row per task before the shuffle. Everything downstream
works on accounts x buckets rows, whatever the size of the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.functions.money import MONEY, zero, money_sum, natural_sign, translated
from ledgerlens.operators.calendar import (assign_bucket, bucket_bounds, date_cuts,
                                           opening_buckets, period_cuts, periods_with_buckets,
                                           request_periods)
from ledgerlens.operators.chart import BALANCE_SHEET_ROOTS, closure_from_nodes
from ledgerlens.operators.filters import (cost_center_project_filter, dimension_filter,
                                          finance_book_filter)
from ledgerlens.sources.ledger import clean_lines
from ledgerlens.sources.tables import Tables
from ledgerlens.spec import ReportRequest

LINE_COLUMNS = ["company", "account", "posting_date", "debit", "credit", "finance_book"]


def request_lines(tables: Tables, request: ReportRequest, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean lines selected by the request's book, cost centre, project and dimension filters."""
    dims = dict(request.dimensions)
    wanted = list(dict.fromkeys([*LINE_COLUMNS, *extra,
                                 *(["cost_center"] if request.cost_centers else []),
                                 *(["project"] if request.projects else []), *dims]))
    return requested(clean_lines(tables, wanted), tables, request)


def requested(lines: DataFrame, tables: Tables, request: ReportRequest) -> DataFrame:
    """The lines that pass the request's book, cost centre, project and dimension filters."""
    lines = finance_book_filter(lines, tables.companies, request.finance_book,
                                request.include_default_book_entries)
    lines = cost_center_project_filter(lines, request.cost_centers, request.projects)
    return dimension_filter(lines, dict(request.dimensions))


def placed_lines(tables: Tables, request: ReportRequest,
                 extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The request's lines with their date ``bucket``, its periods, and the buckets' bounds."""
    periods = materialize(request_periods(tables.companies, tables.fiscal_years, request, tables.years()))
    cuts = period_cuts(periods)
    if tables.clean is not None:
        tables = tables.up_to(periods.agg(F.max("to_date")).first()[0])
    return assign_bucket(request_lines(tables, request, extra), cuts), periods, bucket_bounds(cuts)


def bucket_totals(lines: DataFrame, cuts: DataFrame, keep_after_last: bool = False) -> DataFrame:
    """Debit, credit and line count per (company, account, bucket)."""
    return (assign_bucket(lines.select("company", "account", "posting_date", "debit", "credit"),
                          cuts, keep_after_last=keep_after_last)
            .groupBy("company", "account", "bucket")
            .agg(money_sum("debit").alias("debit"), money_sum("credit").alias("credit"),
                 F.count(F.lit(1)).alias("lines")))


@dataclass(frozen=True)
class Balances:
    """The small inputs every statement is built from.

    periods: company, period_idx, period_key, from_date, to_date, year_start_date
    nodes: reachable accounts of every root type (see ``account_nodes``)
    sheet_nodes: reachable asset, liability and equity accounts of companies with periods
    closure: (company, ancestor, descendant, distance) over ``nodes``
    leaf: company, account, period_idx, amount for non-group sheet accounts, zero-filled
    opening: company, account, opening for non-group sheet accounts, zero-filled
    currency: company, currency
    movements: company, account, root_type, bucket, debit, credit (every root type)
    bucket_periods: company, period_idx, bucket of the request's amounts

    A plan that makes ``leaf`` its own way leaves out what it has no use for.
    """

    periods: DataFrame
    nodes: DataFrame
    sheet_nodes: DataFrame
    closure: DataFrame
    leaf: DataFrame
    currency: DataFrame
    opening: DataFrame | None = None
    movements: DataFrame | None = None
    bucket_periods: DataFrame | None = None


def period_amounts(movements: DataFrame, bucket_periods: DataFrame) -> DataFrame:
    """Signed amount per (company, account, period_idx) from bucket movements."""
    signed = (F.col("debit") - F.col("credit")) * natural_sign("root_type")
    return (movements.join(bucket_periods, ["company", "bucket"])
            .groupBy("company", "account", "period_idx")
            .agg(F.sum(signed).cast(MONEY).alias("amount")))


def compute_balances(tables: Tables, request: ReportRequest,
                     rate: DataFrame | None = None) -> Balances:
    """Aggregate the ledger once for a request and zero-fill the account x period grid.

    ``rate`` (company, rate) restates each non-group account's amount in another
    currency, rounded half up to 2 places before any roll-up.
    """
    periods = materialize(request_periods(tables.companies, tables.fiscal_years, request,
                                          tables.years()))
    nodes = tables.nodes()
    with_periods = periods.select("company").distinct()
    sheet_nodes = (nodes.where(F.col("root_type").isin(*BALANCE_SHEET_ROOTS))
                   .join(with_periods, "company", "left_semi"))
    closure = closure_from_nodes(nodes)

    cuts = period_cuts(periods)
    bounds = bucket_bounds(cuts)
    if tables.clean is not None:
        # Reading the clean table, the latest report end prunes later posting years
        # and row groups at the scan. It is one value of the small periods table.
        tables = tables.up_to(periods.agg(F.max("to_date")).first()[0])
    totals = bucket_totals(request_lines(tables, request), cuts)
    # Accounts x buckets rows: materialised once, read by every amount below.
    movements = materialize(totals.join(nodes.select("company", "account", "root_type"),
                                        ["company", "account"]))
    bucket_periods = periods_with_buckets(periods, bounds, request.accumulated_values)
    # Period 0 holds the opening balance: buckets before period 1's fiscal-year start.
    with_opening = bucket_periods.unionByName(
        opening_buckets(periods, bounds).withColumn("period_idx", F.lit(0)))
    amounts = period_amounts(movements, with_opening)

    leaves = sheet_nodes.where(~F.col("is_group")).select("company", "account")
    slots = periods.select("company", "period_idx").unionByName(
        periods.select("company").distinct().withColumn("period_idx", F.lit(0)))
    filled = (leaves.join(slots, "company")
              .join(amounts, ["company", "account", "period_idx"], "left")
              .select("company", "account", "period_idx",
                      F.coalesce("amount", zero()).alias("amount")))
    if rate is not None:
        filled = (filled.join(rate, "company")
                  .withColumn("amount", translated(F.col("amount"), F.col("rate")))
                  .drop("rate"))
    filled = materialize(filled)
    leaf = filled.where(F.col("period_idx") >= 1)
    opening = filled.where(F.col("period_idx") == 0).select(
        "company", "account", F.col("amount").alias("opening"))
    currency = tables.companies.select("company", F.col("default_currency").alias("currency"))
    return Balances(periods, nodes, sheet_nodes, closure, leaf, currency, opening, movements,
                    bucket_periods)


def hierarchy_rollup(b: Balances) -> DataFrame:
    """Every sheet account's amount per period; a group sums all non-group accounts below it.

    Columns: company, account, is_group, period_idx, amount.
    """
    sums = (b.closure.withColumnRenamed("descendant", "account")
            .join(b.leaf, ["company", "account"])
            .groupBy("company", "ancestor", "period_idx")
            .agg(F.sum("amount").cast(MONEY).alias("amount"))
            .withColumnRenamed("ancestor", "account"))
    grid = (b.sheet_nodes.select("company", "account", "is_group")
            .join(b.periods.select("company", "period_idx"), "company"))
    return (grid.join(sums, ["company", "account", "period_idx"], "left")
            .select("company", "account", "is_group", "period_idx",
                    F.coalesce("amount", zero()).alias("amount")))


def opening_rollup(b: Balances) -> DataFrame:
    """Opening balance of every sheet account (groups sum their descendants).

    Columns: company, account, root_type, opening_balance.
    """
    sums = (b.closure.withColumnRenamed("descendant", "account")
            .join(b.opening, ["company", "account"])
            .groupBy("company", "ancestor").agg(F.sum("opening").cast(MONEY).alias("_o"))
            .withColumnRenamed("ancestor", "account"))
    return (b.sheet_nodes.select("company", "account", "root_type")
            .join(sums, ["company", "account"], "left")
            .select("company", "account", "root_type",
                    F.coalesce("_o", zero()).alias("opening_balance")))


def section_totals(b: Balances) -> DataFrame:
    """One total per company, root type with a reachable account, and period.

    Columns: company, root_type, period_idx, amount.
    """
    sections = b.sheet_nodes.select("company", "root_type").distinct()
    sums = (b.leaf.join(b.sheet_nodes.select("company", "account", "root_type"),
                        ["company", "account"])
            .groupBy("company", "root_type", "period_idx")
            .agg(F.sum("amount").cast(MONEY).alias("amount")))
    grid = sections.join(b.periods.select("company", "period_idx"), "company")
    return (grid.join(sums, ["company", "root_type", "period_idx"], "left")
            .select("company", "root_type", "period_idx",
                    F.coalesce("amount", zero()).alias("amount")))


def period_movements(b: Balances) -> DataFrame:
    """Signed movement inside each period (both ends included), zero-filled.

    Columns: company, account, period_idx, movement. Uses the request's periodic
    buckets whatever its accumulation setting.
    """
    return b.leaf.withColumnRenamed("amount", "movement")


def accumulated_balances(b: Balances) -> DataFrame:
    """Opening balance plus running movements: company, account, period_idx, balance."""
    return b.leaf.withColumnRenamed("amount", "balance")


def section_totals_at(lines: DataFrame, nodes: DataFrame, as_of: DataFrame) -> DataFrame:
    """Asset, liability and equity totals of companies at given dates.

    ``lines``: company, account, posting_date, debit, credit (already selected);
    ``nodes``: company, account, root_type; ``as_of``: company, as_of. Lines are
    bucketed against the day after each date, so the ledger is summed once.
    Columns: company, as_of, root_type, amount (0 for a section without lines; a
    section appears when the company has an account under it).
    """
    dates = as_of.select("company", "as_of").distinct()
    cuts = date_cuts(dates.select("company", F.date_add("as_of", 1).alias("cut_date")))
    sheet = nodes.where(F.col("root_type").isin(*BALANCE_SHEET_ROOTS)).select(
        "company", "account", "root_type")
    signed = (bucket_totals(lines, cuts).join(sheet, ["company", "account"])
              .groupBy("company", "root_type", "bucket")
              .agg(F.sum((F.col("debit") - F.col("credit")) * natural_sign("root_type"))
                   .alias("_net")))
    bounds = bucket_bounds(cuts)
    with_bounds = signed.join(bounds, ["company", "bucket"])
    sums = (dates.join(with_bounds, (dates.company == with_bounds.company) &
                       (with_bounds.hi <= F.date_add(dates.as_of, 1)))
            .groupBy(dates.company, dates.as_of, with_bounds.root_type)
            .agg(F.sum("_net").cast(MONEY).alias("amount")))
    grid = dates.join(sheet.select("company", "root_type").distinct(), "company")
    return (grid.join(sums, ["company", "as_of", "root_type"], "left")
            .select("company", "as_of", "root_type",
                    F.coalesce("amount", zero()).alias("amount")))


def section_figures(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Section totals side by side with profit = A - L - E (missing sections count 0).

    Columns: keys, assets, liabilities, equity, profit.
    """
    def pick(rt):
        return F.coalesce(F.sum(F.when(F.col("root_type") == rt, F.col("amount"))), zero())
    wide = totals.groupBy(*keys).agg(pick("Asset").alias("assets"),
                                     pick("Liability").alias("liabilities"),
                                     pick("Equity").alias("equity"))
    return wide.select(*keys, *[F.col(c).cast(MONEY).alias(c)
                                for c in ("assets", "liabilities", "equity")],
                       (F.col("assets") - F.col("liabilities") - F.col("equity"))
                       .cast(MONEY).alias("profit"))
