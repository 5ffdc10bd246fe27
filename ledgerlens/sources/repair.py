"""Readmit quarantined lines whose account is in the chart but for case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded, materialize
from ledgerlens.functions.money import amount
from ledgerlens.sources.ledger import CLEAN_COLUMNS, quarantine, validated_lines, with_net
from ledgerlens.sources.tables import Tables


def normal_form(text: Column) -> Column:
    """Lower-cased, with single spaces for all runs of Unicode white space and none at the ends."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def account_repairs(tables: Tables) -> DataFrame:
    """Every current line with an unknown account, and the account it may mean.

    Adds to the line's columns: matches (accounts of its company with the same normal form),
    proposed_account (that account if there is just one) and repaired (whether the line is clean with
    it: not on a group or unreachable account, and not zero on both sides).
    """
    forms = tables.account_status().groupBy("company", normal_form(F.col("account")).alias("form")).agg(
        F.count(F.lit(1)).cast("int").alias("found"), F.first(F.struct("account", "reachable", "is_group")).alias("match"))
    unknown = validated_lines(tables).where(F.col("reason") == "unknown_account").withColumn(
        "form", normal_form(F.col("account")))
    fits = F.col("match.reachable") & ~F.col("match.is_group") & ((amount("debit") != 0) | (amount("credit") != 0))
    return (unknown.join(broadcast_if_bounded(forms), ["company", "form"], "left")
            .withColumns({"matches": F.coalesce("found", F.lit(0)),
                          "proposed_account": F.when(F.col("found") == 1, F.col("match.account")),
                          "repaired": F.coalesce((F.col("found") == 1) & fits, F.lit(False))})
            .drop("form", "found", "match"))


def repair_quarantine(tables: Tables, path: str) -> None:
    """Write three tables under ``path``: ``repairs``, all lines looked at; ``clean``, the repaired ones in the
    clean ledger's form; and ``quarantine``, every line that stays there."""
    repairs = materialize(account_repairs(tables))
    repairs.select("entry_id", "company", "account", "matches", "proposed_account", "repaired").write.parquet(
        f"{path}/repairs")
    repaired = repairs.where("repaired")
    with_net(repaired.withColumn("account", F.col("proposed_account"))).select(*CLEAN_COLUMNS).write.parquet(
        f"{path}/clean")
    quarantine(tables).join(repaired.select("entry_id"), "entry_id", "left_anti").write.parquet(f"{path}/quarantine")
