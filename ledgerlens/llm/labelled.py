"""Labelled documents for training, and the fold held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 5
SAMPLE_ROWS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def ids_by_label(labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Ids and labels to learn from: all of them, or an even sample of ``rows`` of each class.

    Rows without an id or label and rows of the held-out fold are left out. The result has at most
    ``2 * rows`` narrow rows, so it can be broadcast.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .dropna().where(~held_out()).distinct())
    by_hash = F.xxhash64("doc_id")
    return known.where("label = 1").orderBy(by_hash).limit(rows).unionAll(
        known.where("label = 0").orderBy(by_hash).limit(rows))


def texts_by_label(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``label`` and ``text`` of the documents that ``ids`` names."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(ids), "doc_id").select("label", "text")
