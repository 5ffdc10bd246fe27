"""Closing lines of a balance sheet: provisional profit, total credit, the opening
check and the optional split of profit brought forward from unclosed years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.money import MONEY, zero, round_half_up

PROVISIONAL_LABEL = "Provisional Profit / Loss (Credit)"
TOTAL_CREDIT_LABEL = "Total (Credit)"
UNCLOSED_LABEL = "Unclosed Fiscal Years Profit / Loss (Credit)"
NOT_CLOSED_MESSAGE = "Previous Financial Year is not closed"


def _pivot_sections(totals: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """A, L, E side by side (NULL for a missing section) plus has_asset."""
    def pick(rt):
        return F.sum(F.when(F.col("root_type") == rt, F.col(value))).cast(MONEY)
    return totals.groupBy(*keys).agg(
        pick("Asset").alias("A"), pick("Liability").alias("L"), pick("Equity").alias("E"),
        F.max((F.col("root_type") == "Asset").cast("int")).alias("_has_asset"))


def provisional_profit_loss(section_totals: DataFrame) -> DataFrame:
    """profit = A - (L + E) per period for companies with an Asset section.

    has_value is true on every row of a company whose profit is non-zero in some period.
    Columns: company, period_idx, profit, has_value.
    """
    s = _pivot_sections(section_totals, "amount", ["company", "period_idx"])
    s = s.where(F.col("_has_asset") == 1)
    profit = (F.col("A") - (F.coalesce("L", zero()) + F.coalesce("E", zero()))).cast(MONEY)
    w = Window.partitionBy("company")
    return (s.select("company", "period_idx", profit.alias("profit"),
                     (F.coalesce("L", zero()) + F.coalesce("E", zero())).cast(MONEY).alias("_le"))
            .withColumn("has_value", F.max(F.col("profit") != 0).over(w)))


def provisional_lines(section_totals: DataFrame) -> DataFrame:
    """The published provisional profit columns: company, period_idx, profit, has_value."""
    return provisional_profit_loss(section_totals).select("company", "period_idx", "profit",
                                                          "has_value")


def total_credit(section_totals: DataFrame) -> DataFrame:
    """profit + L + E per period (always equal to A): company, period_idx, total_credit."""
    s = _pivot_sections(section_totals, "amount", ["company", "period_idx"])
    s = s.where(F.col("_has_asset") == 1)
    profit = F.col("A") - (F.coalesce("L", zero()) + F.coalesce("E", zero()))
    tc = (profit + F.coalesce("L", zero()) + F.coalesce("E", zero())).cast(MONEY)
    return s.select("company", "period_idx", tc.alias("total_credit"))


def opening_balance_check(opening_sections: DataFrame,
                          companies: DataFrame | None = None) -> DataFrame:
    """Opening A - L - E per company, each term and the result rounded half up to 2 places.

    ``opening_sections``: company, root_type, opening (section sums). With ``companies``
    there is one row for each of them, 0 where a company has no sections. Columns:
    company, difference, message.
    """
    s = _pivot_sections(opening_sections, "opening", ["company"])
    if companies is not None:
        s = companies.select("company").distinct().join(s, "company", "left")
    term = [round_half_up(F.coalesce(c, zero())) for c in ("A", "L", "E")]
    diff = round_half_up(term[0] - term[1] - term[2]).cast(MONEY)
    return s.select("company", diff.alias("difference")).withColumn(
        "message", F.when(F.col("difference") != 0, F.lit(NOT_CLOSED_MESSAGE)))
