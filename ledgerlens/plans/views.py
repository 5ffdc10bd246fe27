"""Views over the long-form statement: order, totals, pivot, growth, filtering layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.money import percent_change
from ledgerlens.functions.tags import is_tag
from ledgerlens.operators.filters import mask_root_amounts, zero_row_filter

LINE = ["company", "row_kind", "root_type", "account"]


def statement_order(long: DataFrame) -> DataFrame:
    """One row per company and line: company, row_kind, root_type, account, row_order."""
    return long.select(*LINE, "row_order").distinct()


def row_totals(long: DataFrame) -> DataFrame:
    """One row per company and line: company, row_kind, root_type, account, total."""
    return long.select(*LINE, "total").distinct()


def statement_union(long: DataFrame) -> DataFrame:
    return long.select("company", "period_idx", "row_kind", "root_type", "account",
                       "warn_if_negative", "amount")


def period_pivot(long: DataFrame, periods: DataFrame, n_periods: int = 3) -> DataFrame:
    """One row per line with p1..pN amount columns; companies may have fewer or more periods.

    Columns: company, row_kind, root_type, account, account_name, indent, p1..pN, further
    (the amounts of later periods, in order), total, period_keys (of all periods).
    """
    idx = list(range(1, n_periods + 1))
    later = F.when(F.col("period_idx") > n_periods, F.struct("period_idx", "amount"))
    wide = long.groupBy(*LINE, "account_name", "indent", "total").agg(
        *[F.max(F.when(F.col("period_idx") == i, F.col("amount"))).alias(f"p{i}") for i in idx],
        F.transform(F.sort_array(F.collect_list(later)), lambda s: s["amount"]).alias("further"))
    keys = (periods.groupBy("company")
            .agg(F.sort_array(F.collect_list(F.struct("period_idx", "period_key"))).alias("_k"))
            .select("company", F.transform("_k", lambda s: s["period_key"]).alias("period_keys")))
    return wide.join(keys, "company", "left").select(
        *LINE, "account_name", "indent", *[f"p{i}" for i in idx], "further", "total", "period_keys")


def growth_view(long: DataFrame) -> DataFrame:
    """Percent change of each line on its previous period, rounded half up to 2 places.

    NULL in period 1, for NULL amounts and on a zero base. Columns: company,
    period_idx, row_kind, root_type, account, amount, growth.
    """
    w = Window.partitionBy("company", "row_order").orderBy("period_idx")
    prev = F.lag("amount").over(w)
    prev_idx = F.lag("period_idx").over(w)
    out = long.withColumn("_prev", prev).withColumn("_pi", prev_idx)
    valid = (F.col("_pi") == F.col("period_idx") - 1) & (F.col("_prev") != 0)
    growth = percent_change(F.col("amount"), F.col("_prev"))
    return out.select("company", "period_idx", "row_kind", "root_type", "account", "amount",
                      F.when(valid, growth).cast("decimal(38,2)").alias("growth"))


def statutory_view(long: DataFrame, closure: DataFrame) -> DataFrame:
    """The filing layout: accounts to three levels (amounts already rolled up), the
    provisional and total credit lines; no section totals, root amounts blanked. Accounts
    go only when they and all accounts below them, at any level, are zero throughout."""
    moving = zero_row_filter(long, closure)
    return mask_root_amounts(moving.where(
        ((F.col("row_kind") == "account") & (F.col("indent") <= 2)) |
        F.col("row_kind").isin("provisional", "total_credit")))


def with_schedule(long: DataFrame) -> DataFrame:
    """Each row's stored tag when it counts as one, else NULL."""
    return long.withColumn("schedule", F.when(is_tag("schedule"), F.col("schedule")))
