"""Headline figures and chart series of a balance sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.money import MONEY, zero
from ledgerlens.operators.closing import PROVISIONAL_LABEL

SERIES = {"Asset": "Assets", "Liability": "Liabilities", "Equity": "Equity"}


def _figures(section_totals: DataFrame, profit: DataFrame, periods: DataFrame,
             accumulated: bool) -> DataFrame:
    """A, L, E and profit per company: the last period if accumulated, else summed."""
    companies = periods.select("company").distinct()
    if accumulated:
        last = periods.groupBy("company").agg(F.max("period_idx").alias("period_idx"))
        sections = section_totals.join(last, ["company", "period_idx"])
        profit = profit.join(last, ["company", "period_idx"])
    else:
        sections = section_totals

    def pick(rt):
        return F.sum(F.when(F.col("root_type") == rt, F.col("amount")))
    s = sections.groupBy("company").agg(pick("Asset").alias("A"), pick("Liability").alias("L"),
                                        pick("Equity").alias("E"))
    p = profit.groupBy("company").agg(F.sum("profit").alias("P"))
    out = companies.join(s, "company", "left").join(p, "company", "left")
    return out.select("company", *[F.coalesce(c, zero()).cast(MONEY).alias(c)
                                   for c in ("A", "L", "E", "P")])


def _labelled(fig: DataFrame) -> DataFrame:
    rows = F.array(
        F.struct(F.lit(1).alias("n"), F.lit("Total Asset").alias("label"), F.col("A").alias("value")),
        F.struct(F.lit(2).alias("n"), F.lit("Total Liability").alias("label"), F.col("L").alias("value")),
        F.struct(F.lit(3).alias("n"), F.lit("Total Equity").alias("label"), F.col("E").alias("value")),
        F.struct(F.lit(4).alias("n"), F.lit(PROVISIONAL_LABEL).alias("label"),
                 F.col("P").alias("value")))
    out = fig.select("*", F.inline(rows))
    indicator = F.when(F.col("n") == 4, F.when(F.col("value") > 0, "Green").otherwise("Red"))
    return out.withColumn("indicator", indicator)


def report_summary(section_totals: DataFrame, profit: DataFrame, periods: DataFrame,
                   currency: DataFrame, accumulated: bool = True) -> DataFrame:
    """Total Asset, Total Liability, Total Equity and provisional profit per company.

    Columns: company, label, value, indicator, currency.
    """
    out = _labelled(_figures(section_totals, profit, periods, accumulated))
    return out.join(currency, "company", "left").select(
        "company", "label", "value", "indicator", "currency")


def report_summary_with_primitive(section_totals: DataFrame, profit: DataFrame,
                                  periods: DataFrame, accumulated: bool) -> DataFrame:
    """The summary rows with the primitive figure and chart type on every row.

    Columns: company, label, value, indicator, primitive, chart_type.
    """
    fig = _figures(section_totals, profit, periods, accumulated)
    out = _labelled(fig.withColumn("primitive", (F.col("A") - F.col("L") + F.col("E")).cast(MONEY)))
    return out.select("company", "label", "value", "indicator", "primitive",
                      F.lit("line" if accumulated else "bar").alias("chart_type"))


def primitive_summary(section_totals: DataFrame, profit: DataFrame, periods: DataFrame,
                      accumulated: bool = True) -> DataFrame:
    """A - L + E per company, as the statutory summary states it: company, value."""
    fig = _figures(section_totals, profit, periods, accumulated)
    return fig.select("company", (F.col("A") - F.col("L") + F.col("E")).cast(MONEY).alias("value"))


def chart_series(section_totals: DataFrame, accumulated: bool = True) -> DataFrame:
    """Assets, Liabilities and Equity series by period: company, series, period_idx,
    value, chart_type. A section without accounts gives no series."""
    series = F.lit(None).cast("string")
    for rt, name in SERIES.items():
        series = F.when(F.col("root_type") == rt, F.lit(name)).otherwise(series)
    return section_totals.select(
        "company", series.alias("series"), "period_idx", F.col("amount").alias("value"),
        F.lit("line" if accumulated else "bar").alias("chart_type"))


def latest_period(stmt: DataFrame) -> DataFrame:
    """Keep the rows of each company's greatest period_idx."""
    w = Window.partitionBy("company")
    return (stmt.withColumn("_last", F.max("period_idx").over(w))
            .where(F.col("period_idx") == F.col("_last")).drop("_last"))
