"""Balance sheets by branch, cost centre and project, with subtotals for every combination."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.functions.money import MONEY, money_sum, natural_sign, zero
from ledgerlens.operators.balances import placed_lines
from ledgerlens.operators.calendar import periods_with_buckets
from ledgerlens.operators.chart import BALANCE_SHEET_ROOTS, closure_from_nodes
from ledgerlens.sources.tables import Tables
from ledgerlens.spec import ReportRequest

DIMENSIONS = ("branch", "cost_center", "project")


def balance_sheet_by_dimension(tables: Tables, request: ReportRequest) -> DataFrame:
    """The balance sheet of the lines with each combination of values, for every subset of the dimensions.

    ``dimensions`` names the subset; columns outside it are NULL, and a NULL inside it is a value of
    its own. An account has a row from the first period by whose end it, or one below it, has a line;
    section totals and closing lines are there from the combination's first line on.
    """
    lines, periods, bounds = placed_lines(tables, request, DIMENSIONS)
    nodes = tables.nodes().where(F.col("root_type").isin(*BALANCE_SHEET_ROOTS))
    # One pass over the ledger; subtotals are made from its sums.
    finest = materialize(
        lines.groupBy("company", "account", "bucket", *DIMENSIONS).agg(money_sum(F.col("debit") - F.col("credit")).alias("net"))
        .join(nodes.where("NOT is_group").select("company", "account", "root_type"), ["company", "account"]))
    fixed = ["company", "root_type", "account", "bucket"]
    subsets = [[*fixed, *some] for n in range(len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, n)]
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS])
    sums = finest.groupingSets([[F.col(c) for c in s] for s in subsets], *fixed, *DIMENSIONS).agg(
        named.alias("dimensions"), F.sum("net").alias("net"))
    keys = ["company", "dimensions", *DIMENSIONS, "period_idx"]
    leaf = materialize(
        sums.join(periods_with_buckets(periods, bounds, request.accumulated_values), ["company", "bucket"])
        .groupBy(*keys, "root_type", "account").agg(money_sum(F.col("net") * natural_sign("root_type")).alias("amount")))
    above = closure_from_nodes(nodes).select("company", F.col("descendant").alias("account"), "ancestor")
    accounts = (leaf.join(above, ["company", "account"]).groupBy(*keys, "root_type", F.col("ancestor").alias("account"))
                .agg(money_sum("amount").alias("amount")).withColumn("row_kind", F.lit("account")))
    sections = nodes.groupBy("company").agg(F.collect_set("root_type").alias("sections"))
    sides = leaf.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("root_type") == r, F.col("amount"))), zero()).cast(MONEY).alias(r)
        for r in BALANCE_SHEET_ROOTS]).join(sections, "company")

    def line(kind: str, root: str | None, amount: Column) -> Column:
        """A line of a company that has the section; closing lines need assets."""
        return F.when(F.array_contains("sections", root or "Asset"), F.struct(
            F.lit(kind).alias("row_kind"), F.lit(root).cast("string").alias("root_type"),
            F.lit(None).cast("string").alias("account"), amount.cast(MONEY).alias("amount")))

    profit = F.col("Asset") - F.col("Liability") - F.col("Equity")
    totals = sides.select(*keys, F.inline(F.filter(F.array(
        *[line("section_total", r, F.col(r)) for r in BALANCE_SHEET_ROOTS],
        line("provisional", None, profit), line("total_credit", None, F.col("Asset"))), lambda x: x.isNotNull())))
    columns = [*keys, "row_kind", "root_type", "account", "amount"]
    return accounts.select(*columns).unionByName(totals.select(*columns))
