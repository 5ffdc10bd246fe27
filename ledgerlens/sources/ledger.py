"""Ledger ingest: current versions, validation, clean lines and the quarantine.

Postings arrive as a change feed. The current version of an entry is its row with
the greatest ``modified``; copies of a row are equal, so any of them may win.
Finding them shuffles the columns a report needs by entry_id; ingest, which needs all
columns, shuffles only entry_ids and the few rows with several versions. Reports read
the clean table that ``ingest`` writes, partitioned by company and posting year, so a
report's company and date filters prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.bounded import broadcast_if_bounded
from ledgerlens.functions.money import amount
from ledgerlens.functions.versions import latest_of_few
from ledgerlens.operators.chart import account_nodes
from ledgerlens.sources.schemas import GL_POSTINGS
from ledgerlens.sources.tables import Tables

GL_COLUMNS = [f.name for f in GL_POSTINGS.fields]

CLEAN_COLUMNS = ["entry_id", "company", "account", "posting_date", "debit", "credit", "net",
                 "voucher_type", "voucher_no", "party_type", "party", "cost_center", "project",
                 "finance_book", "branch", "remarks", "created_at", "modified"]

# Checks in the order they are applied; a line is quarantined for the first it fails.
REASONS = ("unknown_company", "unknown_account", "unreachable_account", "group_account",
           "zero_amount")


def current_versions(gl: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per entry_id: the version with the greatest ``modified``.

    ``columns`` limits what is carried through the shuffle; entry_id and modified
    are always kept. Without it, whole rows are shuffled only for entries that have
    several.
    """
    if columns is None:
        return latest_of_few(gl.select(*GL_COLUMNS))
    cols = list(dict.fromkeys(["entry_id", *columns, "modified"]))
    rest = [c for c in cols if c != "entry_id"]
    # entry_id is nearly unique, so a map-side combine would shrink nothing; hash
    # partitioning first keeps the one shuffle and spreads the aggregation evenly.
    return (gl.select(*cols).repartition("entry_id").groupBy("entry_id")
            .agg(F.max_by(F.struct(*rest), "modified").alias("_v"))
            .select("entry_id", *[F.col("_v")[c].alias(c) for c in rest]))


def account_status(chart: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Every chart account with whether it is reachable from a root and a group.

    Columns: company, account, reachable, is_group.
    """
    nodes = nodes if nodes is not None else account_nodes(chart)
    reach = nodes.select("company", "account", F.lit(True).alias("_r"))
    return (chart.select("company", "account", "is_group")
            .join(reach, ["company", "account"], "left")
            .select("company", "account", F.coalesce("_r", F.lit(False)).alias("reachable"),
                    "is_group"))


def with_reason(lines: DataFrame, tables: Tables) -> DataFrame:
    known = tables.companies.select("company", F.lit(True).alias("_known")).distinct()
    status = tables.account_status()
    # Companies and charts of accounts are dimension tables; each is broadcast after a
    # size check and shuffled beside the ledger otherwise.
    j = (lines.join(broadcast_if_bounded(known), "company", "left")
         .join(broadcast_if_bounded(status), ["company", "account"], "left"))
    zero = (amount("debit") == 0) & (amount("credit") == 0)
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_company"))
              .when(F.col("reachable").isNull(), F.lit("unknown_account"))
              .when(~F.col("reachable"), F.lit("unreachable_account"))
              .when(F.col("is_group"), F.lit("group_account"))
              .when(zero, F.lit("zero_amount")))
    return j.withColumn("reason", reason).drop("_known", "reachable", "is_group")


def live_lines(tables: Tables, columns: list[str] | None = None) -> DataFrame:
    """Current versions that are not cancelled, valid or not."""
    cols = None if columns is None else list(dict.fromkeys([*columns, "is_cancelled"]))
    cur = current_versions(tables.gl, cols)
    return cur.where(~F.col("is_cancelled"))


def validated_lines(tables: Tables, columns: list[str] | None = None) -> DataFrame:
    """Current non-cancelled lines with ``reason`` (NULL when the line is clean)."""
    need = None if columns is None else list(dict.fromkeys(
        ["company", "account", "debit", "credit", *columns]))
    return with_reason(live_lines(tables, need), tables)


def with_net(lines: DataFrame) -> DataFrame:
    """Lines with NULL amounts as 0 and ``net`` = debit - credit."""
    return (lines.withColumn("debit", amount("debit")).withColumn("credit", amount("credit"))
            .withColumn("net", (F.col("debit") - F.col("credit")).cast("decimal(19,2)")))


def clean_lines(tables: Tables, columns: list[str] | None = None) -> DataFrame:
    """Clean lines: debit and credit with NULL as 0 and ``net`` = debit - credit.

    With ``columns``, only those (plus the amounts) are carried, which keeps the
    entry_id shuffle narrow for reports that need a few columns.
    """
    if tables.clean is not None:
        keep = CLEAN_COLUMNS if columns is None else [
            c for c in CLEAN_COLUMNS if c in set(columns) | {"debit", "credit", "net"}]
        return tables.clean_until().select(*keep)
    lines = validated_lines(tables, columns).where(F.col("reason").isNull())
    keep = CLEAN_COLUMNS if columns is None else [
        c for c in CLEAN_COLUMNS if c in set(columns) | {"debit", "credit", "net"}]
    return with_net(lines).select(*keep)


def quarantine(tables: Tables) -> DataFrame:
    """Current non-cancelled lines that cannot be reported: entry_id, company, account, reason."""
    return (validated_lines(tables, ["entry_id", "company", "account"])
            .where(F.col("reason").isNotNull())
            .select("entry_id", "company", "account", "reason"))


def ingest(tables: Tables, clean_path: str, quarantine_path: str) -> None:
    """Write the clean ledger, partitioned by company and posting year, and the quarantine.

    Both writes overwrite whole tables, so a rerun on the same input gives the same
    tables.
    """
    # Both tables come from one pass over the ledger; the validated lines are kept
    # (memory, spilling to disk) for the second write and recomputed if lost.
    validated = validated_lines(tables).persist()
    clean = (with_net(validated.where(F.col("reason").isNull())).select(*CLEAN_COLUMNS)
             .withColumn("posting_year", F.year("posting_date")))
    # Rebalancing by the partition columns lets adaptive execution write one file for
    # a small company-year and split a hot one (a third of the ledger, say) into
    # several files of the advisory size, instead of one file per task and folder.
    (clean.hint("rebalance", "company", "posting_year")
     .write.mode("overwrite").partitionBy("company", "posting_year").parquet(clean_path))
    (validated.where(F.col("reason").isNotNull())
     .select("entry_id", "company", "account", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    validated.unpersist()


def read_clean(spark, clean_path: str, with_year: bool = False) -> DataFrame:
    """Read a clean ledger written by ``ingest`` back in its column order.

    ``with_year`` keeps the posting_year partition column, so date bounds can prune
    whole folders.
    """
    # Declared types: folder names alone would turn a company code like 0100 into a number.
    types = {f.name: f.dataType.simpleString() for f in GL_POSTINGS} | {"net": "decimal(19,2)"}
    schema = ", ".join(f"{c} {types[c]}" for c in CLEAN_COLUMNS)
    df = spark.read.schema(f"{schema}, posting_year int").parquet(clean_path)
    return df.select(*CLEAN_COLUMNS, *(["posting_year"] if with_year else []))
