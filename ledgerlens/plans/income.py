"""Income statements, and where profit differs from the balance sheet's.

Income and expense are movements: a period shows the lines dated inside it. Closing vouchers only
move profit to equity, so the statement leaves them out.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded, materialize
from ledgerlens.functions.money import MONEY, money_sum, zero
from ledgerlens.operators.audits import CLOSING_VOUCHER
from ledgerlens.operators.balances import (Balances, compute_balances, hierarchy_rollup, placed_lines, requested,
                                           section_totals)
from ledgerlens.operators.calendar import assign_bucket, period_cuts, periods_with_buckets
from ledgerlens.operators.chart import PROFIT_AND_LOSS_ROOTS, closure_from_nodes
from ledgerlens.operators.closing import provisional_profit_loss
from ledgerlens.plans.statement import SHEET_COLUMNS
from ledgerlens.sources.ledger import validated_lines, with_net
from ledgerlens.sources.tables import Tables
from ledgerlens.spec import ReportRequest

NET_PROFIT_LABEL = "Net Profit / Loss (Credit)"


def _line(frame: DataFrame, row_kind: str, root_type: Column, label: Column) -> DataFrame:
    """A line that stands for no account."""
    return frame.select(
        "company", "period_idx", F.lit(row_kind).alias("row_kind"), root_type.cast("string").alias("root_type"),
        F.lit(None).cast("string").alias("account"), label.alias("account_name"), F.lit(None).cast("int").alias("indent"),
        F.lit(False).alias("is_group"), F.col("amount").cast(MONEY).alias("amount"))


def income_statement(tables: Tables, request: ReportRequest) -> DataFrame:
    """Income and expense accounts of every company and period, section totals and net profit.

    Income counts credit less debit, expense debit less credit. A group sums the non-group accounts
    below it. A company without accounts of either kind has no rows.
    """
    lines, periods, bounds = placed_lines(tables, request, ("voucher_type",))
    nodes = tables.nodes().where(F.col("root_type").isin(*PROFIT_AND_LOSS_ROOTS)).join(
        periods.select("company").distinct(), "company", "left_semi")
    sums = (lines.where(~F.col("voucher_type").eqNullSafe(CLOSING_VOUCHER))
            .groupBy("company", "account", "bucket").agg(money_sum(F.col("debit") - F.col("credit")).alias("net")))
    sign = F.when(F.col("root_type") == "Expense", 1).otherwise(-1)
    leaf = materialize(
        sums.join(nodes.where("NOT is_group").select("company", "account", "root_type"), ["company", "account"])
        .join(periods_with_buckets(periods, bounds, accumulated=False), ["company", "bucket"])
        .groupBy("company", "account", "period_idx").agg(money_sum(F.col("net") * sign).alias("amount")))
    currency = tables.companies.select("company", F.col("default_currency").alias("currency"))
    amounts = hierarchy_rollup(Balances(periods, nodes, nodes, closure_from_nodes(nodes), leaf, currency))
    accounts = materialize(nodes.join(amounts.drop("is_group"), ["company", "account"]).select(
        "company", "period_idx", F.lit("account").alias("row_kind"), "root_type", "account", "account_name",
        F.col("depth").cast("int").alias("indent"), "is_group", "amount"))
    sections = accounts.where("indent = 0").groupBy("company", "period_idx", "root_type").agg(
        money_sum("amount").alias("amount"))
    side = F.when(F.col("root_type") == "Expense", "Debit").otherwise("Credit")
    net = sections.groupBy("company", "period_idx").agg(money_sum(-F.col("amount") * sign).alias("amount"))
    rows = (accounts
            .unionByName(_line(sections, "section_total", F.col("root_type"),
                               F.format_string("Total %s (%s)", "root_type", side)))
            .unionByName(_line(net, "net_profit", F.lit(None), F.lit(NET_PROFIT_LABEL))))
    line = Window.partitionBy("company", "row_kind", "root_type", "account")
    return (rows.withColumn("total", F.sum("amount").over(line).cast(MONEY))
            .join(periods.select("company", "period_idx", "period_key"), ["company", "period_idx"])
            .join(currency, "company", "left").select(*SHEET_COLUMNS))


def income_statement_check(tables: Tables, request: ReportRequest) -> DataFrame:
    """Income and expense beside the balance sheet's provisional profit, and what explains a difference.

    One row per company with assets, and period; amounts are those of the period alone.
    ``unbalanced`` is debit less credit over all current lines, valid or not, ``quarantined`` the
    same over those that can't be reported. Their difference is that of the two profits.
    """
    b = compute_balances(tables, replace(request, accumulated_values=False))

    def net(root: str) -> Column:
        return F.sum(F.when(F.col("root_type") == root, F.col("debit") - F.col("credit")))

    profits = (b.movements.join(b.bucket_periods, ["company", "bucket"]).groupBy("company", "period_idx")
               .agg((-net("Income")).alias("income"), net("Expense").alias("expense")))
    lines = with_net(requested(validated_lines(tables, [
        "company", "account", "posting_date", "voucher_no", "finance_book", "cost_center", "project",
        *dict(request.dimensions)]), tables, request))
    bad = F.col("reason").isNotNull()
    # The lines of a voucher are few; a period's vouchers are summed before they meet in one task.
    vouchers = (assign_bucket(lines, period_cuts(b.periods))
                .join(broadcast_if_bounded(b.bucket_periods), ["company", "bucket"])
                .groupBy("company", "period_idx", "voucher_no")
                .agg(F.sum("net").alias("net"), F.sum(F.when(bad, F.col("net"))).alias("bad"), F.count_if(bad).alias("n")))
    faults = vouchers.groupBy("company", "period_idx").agg(
        F.sum("net").alias("unbalanced"), F.sum("bad").alias("quarantined"), F.sum("n").alias("quarantined_lines"),
        F.count_if((F.col("net") != 0) & F.col("voucher_no").isNotNull()).alias("unbalanced_vouchers"))
    keys = ["company", "period_idx"]
    found = provisional_profit_loss(section_totals(b)).join(profits, keys, "left").join(faults, keys, "left")

    def amount(name: str) -> Column:
        return F.coalesce(name, zero()).cast(MONEY)

    return found.select(
        *keys, amount("income").alias("income"), amount("expense").alias("expense"), "profit",
        (F.col("profit") - amount("income") + amount("expense")).cast(MONEY).alias("difference"),
        amount("unbalanced").alias("unbalanced"), F.coalesce("unbalanced_vouchers", F.lit(0)).alias("unbalanced_vouchers"),
        amount("quarantined").alias("quarantined"), F.coalesce("quarantined_lines", F.lit(0)).alias("quarantined_lines"))
