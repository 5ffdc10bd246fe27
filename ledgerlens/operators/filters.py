"""Ledger filters of a report request, and display filters on statement rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded


# ---------------------------------------------------------------- ledger lines

def finance_book_filter(lines: DataFrame, companies: DataFrame, book: str | None,
                        include_default: bool) -> DataFrame:
    """Keep lines without a book, in the requested book, or, when ``include_default``,
    in the company's default book. Matching is exact."""
    keep = F.col("finance_book").isNull()
    if book is not None:
        keep = keep | (F.col("finance_book") == F.lit(book))
    if not include_default:
        return lines.where(keep)
    defaults = companies.select("company", F.col("default_finance_book").alias("_dfb"))
    joined = lines.join(broadcast_if_bounded(defaults), "company", "left")
    keep = keep | (F.col("finance_book") == F.col("_dfb"))
    return joined.where(keep).drop("_dfb")


def cost_center_project_filter(lines: DataFrame, cost_centers: Iterable[str] = (),
                               projects: Iterable[str] = ()) -> DataFrame:
    """OR within a list, AND across lists; an empty list means no filter."""
    return dimension_filter(lines, {"cost_center": tuple(cost_centers),
                                    "project": tuple(projects)})


def dimension_filter(lines: DataFrame, dimensions: Mapping[str, Iterable[str]]) -> DataFrame:
    """Restrict lines by accounting dimensions: {column: allowed values}.

    NULL never matches a non-empty list; matching is exact.
    """
    out = lines
    for column, values in dimensions.items():
        values = tuple(values)
        if values:
            out = out.where(F.col(column).isin(*values))
    return out


# ---------------------------------------------------------------- statement rows

def level_filter(stmt: DataFrame, level: int | None) -> DataFrame:
    """Keep rows with indent + 1 <= level; a NULL indent counts as 0. None keeps all."""
    if level is None:
        return stmt
    return stmt.where(F.coalesce(F.col("indent"), F.lit(0)) + 1 <= F.lit(level))


def drop_root_groups(stmt: DataFrame) -> DataFrame:
    """Remove group rows with no parent (NULL or empty), tagged or not."""
    root_group = F.coalesce(F.col("is_group"), F.lit(False)) & \
        (F.coalesce(F.col("parent_account"), F.lit("")) == "")
    return stmt.where(~root_group)


# Statutory wording of the section-total labels, exact match only.
SECTION_LABELS = {
    "Total Asset (Debit)": "Total Current Assets (Debit)",
    "Total Liability (Credit)": "Total Current Liabilities (Credit)",
}


def relabel(stmt: DataFrame, mapping: Mapping[str, str] = SECTION_LABELS) -> DataFrame:
    """Exact-match rename of ``account_name`` on any row."""
    name = F.col("account_name")
    expr = name
    for old, new in mapping.items():
        expr = F.when(name == F.lit(old), F.lit(new)).otherwise(expr)
    return stmt.withColumn("account_name", expr)


def mask_root_amounts(stmt: DataFrame, columns: Iterable[str] = ("amount", "total")) -> DataFrame:
    """Blank amounts on rows whose indent is exactly 0; NULL indents keep theirs."""
    out = stmt
    for c in columns:
        out = out.withColumn(c, F.when(F.col("indent") == 0, F.lit(None)).otherwise(F.col(c)))
    return out


def zero_row_filter(stmt: DataFrame, closure: DataFrame) -> DataFrame:
    """Drop every row of an account when it and all its descendants are 0 in every period.

    Section totals and closing lines stay. ``closure`` holds (company, ancestor,
    descendant) pairs, self included.
    """
    moving = (stmt.where(F.col("account").isNotNull() & (F.col("amount") != 0))
              .select("company", F.col("account").alias("descendant")).distinct())
    shown = (closure.join(moving, ["company", "descendant"])
             .select("company", F.col("ancestor").alias("account")).distinct())
    accounts = stmt.where(F.col("account").isNotNull()).join(shown, ["company", "account"],
                                                             "left_semi")
    return accounts.unionByName(stmt.where(F.col("account").isNull()))
