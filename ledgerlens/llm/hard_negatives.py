"""Find hard negatives: vectors of another label that score almost as high as an anchor's positives.

Every vector is stored with its angles to a few reference directions, and vectors near the same
reference lie together. By the triangle inequality, the angles of a window of such vectors and those
of an anchor bound the angle between them from both sides. Its cosines times the lengths bound the
window's scores. Only windows whose bounds overlap the scores asked for are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.llm.vectors import finite, matrix, whole_numbers, workable

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
REFERENCES = 16
WINDOW = 128
# Searches that a pass over all vectors serves; they are sent to every task.
SEARCHES = 20_000
# What rounding can do to a bound, as a share of the product of two lengths.
SLACK = 1e-6
FOUND = "anchor_id long, search long, found_id long, score long"


def _with_angles(references: np.ndarray):
    """Add each vector's length, its angles to the references, and which one is nearest."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = matrix(batch.column("numbers")).astype(np.float64)
                length = np.sqrt((values * values).sum(axis=1))
                cosine = values @ references.T / np.maximum(length, 1)[:, None]
                angles = np.arccos(np.clip(cosine, -1, 1))
                nearest = angles.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(length), pa.array(angles.tolist(), pa.list_(pa.float64())),
                     pa.array(nearest.astype(np.int32)), pa.array(angles.min(axis=1))],
                    names=[*batch.schema.names, "length", "angles", "nearest", "angle"])
    return rows


class Searches:
    """Anchors with the scores each asks for, and the best vectors found for them so far."""

    def __init__(self, table: pa.Table, same_label: bool, keep: int):
        table = table.combine_chunks()
        column = {name: table.column(name).combine_chunks() for name in table.column_names}
        self.anchor, self.search, self.label, self.low, self.high = (
            column[name].to_numpy(zero_copy_only=False) for name in ("anchor_id", "search", "label", "low", "high"))
        self.values, self.angles = matrix(column["numbers"]), matrix(column["angles"])
        self.length = column["length"].to_numpy()
        self.same_label = same_label
        self.score = np.full((len(table), keep), np.iinfo(np.int64).min)
        self.found = np.full((len(table), keep), np.iinfo(np.int64).max)

    def bounds(self, angles: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest score of each anchor with the vectors of a window."""
        low, high = angles.min(axis=0), angles.max(axis=0)
        least = np.maximum(0, np.maximum(self.angles - high, low - self.angles)).max(axis=1)
        most = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(axis=1)
        slack = SLACK * length.max() * self.length + SLACK
        top, bottom = np.cos(least), np.cos(np.clip(most, least, np.pi))
        return (bottom * self.length * np.where(bottom < 0, length.max(), length.min()) - slack,
                top * self.length * np.where(top < 0, length.min(), length.max()) + slack)

    def look(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, angles: np.ndarray,
             length: np.ndarray) -> None:
        """Score a window's vectors for the anchors that it can matter to, and keep the best."""
        bottom, top = self.bounds(angles, length)
        open_ = np.flatnonzero((top >= np.maximum(self.low, self.score[:, -1])) & (bottom <= self.high))
        if not len(open_):
            return
        score = (workable(self.values[open_]) @ workable(values).T).astype(np.int64)
        fits = (score >= self.low[open_, None]) & (score <= self.high[open_, None])
        fits &= (self.label[open_, None] == labels) == self.same_label
        fits &= (self.anchor[open_, None] != ids) & (score >= self.score[open_, -1:])
        some = fits.any(axis=1)
        open_, score, fits = open_[some], score[some], fits[some]
        score = np.c_[self.score[open_], np.where(fits, score, np.iinfo(np.int64).min)]
        found = np.c_[self.found[open_], np.where(fits, ids, np.iinfo(np.int64).max)]
        best = np.lexsort((found, -np.maximum(score, -np.iinfo(np.int64).max)))[:, :self.score.shape[1]]
        self.score[open_], self.found[open_] = (np.take_along_axis(x, best, axis=1) for x in (score, found))

    def results(self) -> pa.RecordBatch:
        at, rank = np.nonzero(self.found < np.iinfo(np.int64).max)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.anchor[at], self.search[at], self.found[at, rank], self.score[at, rank])],
            names=["anchor_id", "search", "found_id", "score"])


def _look_through(table: pa.Table, same_label: bool, keep: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = Searches(table, same_label, keep)
        for batch in batches:
            ids, labels, length = (batch.column(c).to_numpy() for c in ("vec_id", "label", "length"))
            values, angles = matrix(batch.column("numbers")), matrix(batch.column("angles"))
            for start in range(0, len(batch), WINDOW):
                at = slice(start, start + WINDOW)
                searches.look(ids[at], labels[at], values[at], angles[at], length[at])
        yield searches.results()
    return rows


def best_matches(vectors: DataFrame, searches: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` best vectors for every search, with ``rank`` from 1; ties go to the smaller id.

    Each pass over the vectors serves a block of about ``SEARCHES`` searches, so what tasks are sent
    is bounded, and the number of passes grows with the number of searches.
    """
    blocks = -(-searches.count() // SEARCHES)
    block = F.pmod(F.xxhash64("anchor_id", "search"), F.lit(blocks or 1))
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "found_id")
    spark = vectors.sparkSession
    best = spark.createDataFrame([], FOUND + ", rank int")
    for k in range(blocks):
        table = searches.where(block == k).toArrow()
        found = vectors.mapInArrow(_look_through(table, same_label, keep), FOUND)
        best = best.unionAll(materialize(found.withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") <= keep)))
    return best


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of other labels just below it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. ``is_anchor``
    chooses anchors among them. Components become ``floor(scale * x)``, and a score is the inner
    product with the anchor. An anchor's positives are its ``positives`` best other vectors of its
    label. A hard negative scores at most as high as the positive, and at least ``least_percent``
    hundredths of that. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``, with up to ``negatives`` rows for each positive.

    Rows take no part if the label or vector is null, a component is null, infinite or NaN, or the
    vector has another length than that of the smallest id. Equal scores go by the smaller id. A
    positive with a score below 0 has no hard negatives. An empty table gives no rows.
    """
    kept = vectors.where(finite("embedding") & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        whole_numbers("embedding", scale).alias("numbers"), is_anchor.alias("is_anchor"))
    first = kept.orderBy("vec_id").select(F.size("numbers").alias("size")).first()
    size = first.size if first else 0
    kept = kept.where(F.size("numbers") == size)
    chosen = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("numbers").collect()
    references = np.array([r.numbers for r in chosen], np.float64).reshape(len(chosen), size)
    references /= np.maximum(np.sqrt((references * references).sum(axis=1)), 1)[:, None]
    stored = materialize(kept.mapInArrow(_with_angles(references), (
        "vec_id long, label long, numbers array<long>, is_anchor boolean, length double, angles array<double>, "
        "nearest int, angle double")).sortWithinPartitions("nearest", "angle"))

    anchors = stored.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "numbers", "angles", "length")
    anything = anchors.withColumns({"search": F.lit(0).cast("long"), "low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)})
    best = best_matches(stored, anything, True, positives).select(
        "anchor_id", F.col("found_id").alias("search"), F.col("score").alias("high"))
    least = F.ceil(F.col("high") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    wanted = materialize(anchors.join(best.withColumn("low", least).where("low <= high"), "anchor_id"))
    found = best_matches(stored, wanted, False, negatives)
    return found.join(wanted.select("anchor_id", "search", "high"), ["anchor_id", "search"]).select(
        "anchor_id", F.col("search").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
