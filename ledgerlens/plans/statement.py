"""The balance sheet as one long DataFrame: a row per company, line and period.

Columns of the long form:
  company, currency, period_idx, period_key, row_kind, row_order, root_type,
  account, account_name, parent_account, indent, is_group, schedule,
  warn_if_negative, amount, total

row_kind is account, section_total, unclosed, provisional or total_credit.
Lines are ordered asset, liability and equity sections (accounts depth first,
siblings by account, then the section total), then the closing lines.
Every step after ``compute_balances`` works on accounts x periods rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.functions.money import MONEY
from ledgerlens.operators.balances import (Balances, compute_balances, hierarchy_rollup,
                                           opening_rollup, section_totals)
from ledgerlens.operators.closing import (PROVISIONAL_LABEL, TOTAL_CREDIT_LABEL, UNCLOSED_LABEL,
                                          opening_balance_check, provisional_profit_loss,
                                          total_credit)
from ledgerlens.operators.filters import relabel
from ledgerlens.sources.tables import Tables
from ledgerlens.spec import ReportRequest

SECTION_RANK = {"Asset": 1, "Liability": 2, "Equity": 3}
CLOSING_RANK = {"unclosed": 4, "provisional": 5, "total_credit": 6}

LONG_COLUMNS = ["company", "currency", "period_idx", "period_key", "row_kind", "row_order",
                "root_type", "account", "account_name", "parent_account", "indent", "is_group",
                "schedule", "warn_if_negative", "amount", "total"]

SHEET_COLUMNS = ["company", "period_idx", "period_key", "row_kind", "root_type", "account",
                 "account_name", "indent", "is_group", "currency", "amount", "total"]


def _section_rank(col):
    expr = F.lit(None).cast("int")
    for name, rank in SECTION_RANK.items():
        expr = F.when(col == name, F.lit(rank)).otherwise(expr)
    return expr


def _synthetic(frame: DataFrame, row_kind: str, name, amount, root_type=None,
               warn: bool = True) -> DataFrame:
    return frame.select(
        "company", "period_idx",
        F.lit(row_kind).alias("row_kind"),
        (root_type if root_type is not None else F.lit(None).cast("string")).alias("root_type"),
        F.lit(None).cast("string").alias("account"),
        name.cast("string").alias("account_name"),
        F.lit(None).cast("string").alias("parent_account"),
        F.lit(None).cast("int").alias("indent"),
        F.lit(False).alias("is_group"),
        F.lit(None).cast("string").alias("schedule"),
        F.lit(warn).alias("warn_if_negative"),
        amount.cast(MONEY).alias("amount"))


def statement_parts(b: Balances, split_unclosed: bool = False) -> DataFrame:
    """Union of the sections and closing lines, before ordering and totals.

    Section totals carry the delegated labels ``Total Asset (Debit)`` and so on;
    ``statement`` renames them.
    """
    amounts = hierarchy_rollup(b)
    accounts = materialize(
        b.sheet_nodes.join(amounts.drop("is_group"), ["company", "account"])
        .select("company", "period_idx", F.lit("account").alias("row_kind"),
                "root_type", "account", "account_name", "parent_account",
                F.col("depth").cast("int").alias("indent"), "is_group", "schedule",
                F.lit(False).alias("warn_if_negative"), "amount", "path"))
    # A section total is the sum of its roots, each of which sums its leaves.
    totals = (accounts.where(F.col("indent") == 0)
              .groupBy("company", "root_type", "period_idx")
              .agg(F.sum("amount").cast(MONEY).alias("amount")))
    side = F.when(F.col("root_type") == "Asset", "Debit").otherwise("Credit")
    label = F.concat(F.lit("Total "), F.col("root_type"), F.lit(" ("), side, F.lit(")"))
    section_rows = _synthetic(totals, "section_total", label, F.col("amount"),
                              root_type=F.col("root_type"), warn=False)
    profit = provisional_profit_loss(totals)
    profit_amount = F.col("profit")
    parts = [section_rows]
    if split_unclosed:
        # A company without assets has no profit line to adjust, but keeps its unclosed rows.
        check = (opening_balance_check(opening_sections(b)).where(F.col("difference") != 0)
                 .select("company", "difference"))
        parts.append(_synthetic(b.periods.select("company", "period_idx").join(check, "company"), "unclosed",
                                F.lit(UNCLOSED_LABEL), F.col("difference")))
        profit = profit.join(check, "company", "left")
        profit_amount = F.col("profit") - F.coalesce(F.col("difference"), F.lit(0))
    provisional_name = F.when(F.col("has_value"), F.lit(PROVISIONAL_LABEL))
    parts.append(_synthetic(profit, "provisional", provisional_name, profit_amount))
    parts.append(_synthetic(profit, "total_credit", F.lit(TOTAL_CREDIT_LABEL),
                            F.col("profit") + F.col("_le")))
    out = accounts
    for part in parts:
        out = out.unionByName(part.withColumn("path", F.array().cast("array<string>")))
    if split_unclosed:
        out = out.join(profit.select("company", "period_idx", "profit"),
                       ["company", "period_idx"], "left")
    return out


def opening_sections(b: Balances) -> DataFrame:
    """Opening balance per company and section: company, root_type, opening."""
    return (b.opening.join(b.sheet_nodes.select("company", "account", "root_type"),
                           ["company", "account"])
            .groupBy("company", "root_type").agg(F.sum("opening").cast(MONEY).alias("opening")))


def order_lines(parts: DataFrame) -> DataFrame:
    """row_order per company: sections in order, accounts depth first by path, then the
    section total; then unclosed, provisional and total credit."""
    kind_rank = (F.when(F.col("row_kind") == "account", 0)
                 .when(F.col("row_kind") == "section_total", 1).otherwise(0))
    closing = F.lit(None).cast("int")
    for kind, rank in CLOSING_RANK.items():
        closing = F.when(F.col("row_kind") == kind, F.lit(rank)).otherwise(closing)
    rank = F.coalesce(closing, _section_rank(F.col("root_type")))
    w = Window.partitionBy("company").orderBy(rank, kind_rank, F.col("path"))
    return parts.withColumn("row_order", F.dense_rank().over(w).cast("int"))


def statement(tables: Tables, request: ReportRequest, rate: DataFrame | None = None,
              balances: Balances | None = None, rename: bool = True) -> DataFrame:
    """The long-form balance sheet of every company for one request."""
    b = balances or compute_balances(tables, request, rate)
    parts = order_lines(statement_parts(b, request.split_unclosed))
    line = Window.partitionBy("company", "row_order")
    total = F.sum("amount").over(line).cast(MONEY)
    if request.split_unclosed:
        # The provisional line keeps the total of its unadjusted amounts; the unclosed
        # line's total is its amount once.
        total = (F.when(F.col("row_kind") == "provisional",
                        F.sum("profit").over(line).cast(MONEY))
                 .when(F.col("row_kind") == "unclosed", F.col("amount"))
                 .otherwise(total))
    out = (parts.withColumn("total", total)
           .join(b.periods.select("company", "period_idx", "period_key"),
                 ["company", "period_idx"])
           .join(b.currency, "company", "left"))
    if rename:
        out = relabel(out)
    if rate is not None:
        out = out.withColumn("currency", F.lit(request.presentation_currency))
    # Accounts x periods rows, read by several views of one job: materialise once.
    return materialize(out.select(*LONG_COLUMNS))


def sheet(long: DataFrame) -> DataFrame:
    """Project the long form to the published balance sheet columns."""
    return long.select(*SHEET_COLUMNS)


def opening_balances(b: Balances) -> DataFrame:
    return opening_rollup(b)
