"""Account master data: applying the edit history to the chart of accounts.

Edits may arrive late and out of order, so the winner per account and field is
chosen by when it was made (changed_at, then edit_id), never by delivery order.
The result is the same for any order of the edit rows, and a rerun with the same
edits writes the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ledgerlens.sources.schemas import CHART_ACCOUNTS

CHART_COLUMNS = [f.name for f in CHART_ACCOUNTS.fields]
EDITABLE = ("schedule", "is_group", "account_name", "parent_account")


def _distinct_edits(edits: DataFrame) -> DataFrame:
    """Repeated deliveries of an edit (same edit_id) count once."""
    return edits.dropDuplicates(["edit_id"])


def accepted_edits(chart: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits naming an existing account (exact match)."""
    return _distinct_edits(edits).join(chart.select("account"), "account", "left_semi")


def rejected_edits(chart: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that cannot apply, with ``reason`` (unknown_account)."""
    return (_distinct_edits(edits).join(chart.select("account"), "account", "left_anti")
            .withColumn("reason", F.lit("unknown_account")))


def winning_edits(chart: DataFrame, edits: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """The last accepted edit per account and field (changed_at, then edit_id).

    With ``until``, only edits made at or before that instant count.
    Columns: account, field, new_value, changed_at.
    """
    acc = accepted_edits(chart, edits).where(F.col("field").isin(*EDITABLE))
    if until is not None:
        acc = acc.where(F.col("changed_at") <= F.lit(until))
    return (acc.groupBy("account", "field")
            .agg(F.max_by(F.struct("new_value", "changed_at"),
                          F.struct("changed_at", "edit_id")).alias("_w"))
            .select("account", "field", F.col("_w.new_value").alias("new_value"),
                    F.col("_w.changed_at").alias("changed_at")))


def _blank_to_null(col):
    return F.when(F.trim(col) == "", F.lit(None)).otherwise(col)


def account_master_merge(chart: DataFrame, edits: DataFrame) -> DataFrame:
    """The current chart: every chart row with its fields set by the winning edits.

    schedule takes the new value as given, blank or NULL giving NULL; is_group reads
    1 and 0; names and parents are taken as given. modified is the latest of the
    row's own and its winning edits' times.
    """
    wins = winning_edits(chart, edits)
    wide = wins.groupBy("account").agg(
        *[F.max(F.when(F.col("field") == f, F.lit(True))).alias(f"_has_{f}") for f in EDITABLE],
        *[F.max_by(F.when(F.col("field") == f, F.col("new_value")),
                   F.when(F.col("field") == f, F.lit(1)).otherwise(F.lit(0))).alias(f"_new_{f}")
          for f in EDITABLE],
        F.max("changed_at").alias("_changed"))
    j = chart.join(wide, "account", "left")

    def edited(field, value):
        return F.when(F.col(f"_has_{field}").isNotNull(), value).otherwise(F.col(field))
    flag = F.col("_new_is_group")
    is_group = (F.when(flag == "1", F.lit(True)).when(flag == "0", F.lit(False))
                .otherwise(F.col("is_group")))
    out = (j.withColumn("schedule", edited("schedule", _blank_to_null(F.col("_new_schedule"))))
           .withColumn("is_group", edited("is_group", is_group))
           .withColumn("account_name", edited("account_name", F.col("_new_account_name")))
           .withColumn("parent_account", edited("parent_account", F.col("_new_parent_account")))
           .withColumn("modified", F.greatest("modified", "_changed")))
    return out.select(*CHART_COLUMNS)


def account_tags_as_of(chart: DataFrame, edits: DataFrame, instant: dt.datetime) -> DataFrame:
    """Each account's schedule tag as it stood at ``instant``: account, company, schedule."""
    wins = (winning_edits(chart, edits, until=instant).where(F.col("field") == "schedule")
            .select("account", F.lit(True).alias("_edited"),
                    _blank_to_null(F.col("new_value")).alias("_tag")))
    return (chart.join(wins, "account", "left")
            .select("account", "company",
                    F.when(F.col("_edited").isNotNull(), F.col("_tag"))
                    .otherwise(F.col("schedule")).alias("schedule")))


def write_current_chart(chart: DataFrame, edits: DataFrame, chart_path: str,
                        rejected_path: str) -> None:
    """Write the merged chart and the rejected edits; both overwrite whole tables."""
    account_master_merge(chart, edits).write.mode("overwrite").parquet(chart_path)
    rejected_edits(chart, edits).write.mode("overwrite").parquet(rejected_path)
