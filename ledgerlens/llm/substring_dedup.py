"""Remove passages that already stand earlier in the corpus.

A passage is a window of consecutive words. Hashing every window of a corpus would shuffle one
row for each word, so candidates come from anchors: shorter windows hashed only where their
place modulo a period belongs to a difference cover. Any two equal windows share an anchor at
the same distance from their starts, whatever their places. Only windows around anchors that
occur twice are then compared in full.

No key is hot: each slice of texts sends one row for a hash that it holds many times, and
settles its other occurrences itself.

Shuffled rows are kept narrow. ``place`` is one number. From 0 it is a single place that still
needs a partner: its upper half is the first word, its lower half 0. Below 0 it is, negated, a run of
places known to be repeated: the first, and one more than the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.llm.texts import mix, slices, split_words, window_hashes

WINDOW_WORDS = 20
# Perfect difference covers by period: every residue is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}

ANCHORS = "anchor long, doc_id long, place long"
PASSAGES = "hash long, check int, doc_id long, place long"
LOWER_HALF = 0xFFFFFFFF
KEPT = "doc_id long, text string, n_words long, n_removed long"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors at least a third of the window long."""
    period = max(p for p in COVERS if 3 * (p - 1) <= 2 * window)
    return period, COVERS[period]


def _runs(text: np.ndarray, place: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of places at most ``step`` apart within one text."""
    if not len(text):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cut = np.flatnonzero((np.diff(text) != 0) | (np.diff(place) > step)) + 1
    return np.r_[0, cut], np.r_[cut, len(text)] - 1


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").to_numpy(zero_copy_only=False)


def _run(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The ``place`` of runs known to be repeated, from their first to their last place."""
    return -((start << 32) | (stop + 1))


def _scattered(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Keys that spread rows which need no partner evenly."""
    return mix(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64))


def _anchor_rows(window: int):
    period, cover = cover_for(window)
    size, chosen = window - period + 1, np.isin(np.arange(period), cover)
    step = max(np.diff([*cover, cover[0] + period]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            at, hashes = window_hashes(words, size)
            keep = chosen[words.place[at] % period]
            at, hashes = at[keep], hashes[keep]
            values, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            known = counts[which] > 1
            doc, place = _ids(part)[words.text[at]], words.place[at]
            first, last = _runs(words.text[at[known]], place[known], step)
            run_doc, run_start = doc[known][first], place[known][first]
            shared = values[counts > 1]
            none = np.zeros(len(shared), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([hashes[~known], _scattered(run_doc, run_start),
                                         shared]).view(np.int64)),
                pa.array(np.concatenate([doc[~known], run_doc, none]).astype(np.int64),
                         mask=np.repeat([False, True], [(~known).sum() + len(first), len(none)])),
                pa.array(np.concatenate([place[~known] << 32, _run(run_start, place[known][last]), none])),
            ], names=["anchor", "doc_id", "place"])
    return rows


def _places(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last place of every run in a column of lists of places."""
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    places = column.flatten().to_numpy()
    start = np.abs(places) >> 32
    stop = np.where(places < 0, (np.abs(places) & LOWER_HALF) - 1, start)
    return np.repeat(np.arange(len(column)), counts), start, stop


def _covered(counts: np.ndarray, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """For the words of all rows in order: whether an interval (both ends included) covers each."""
    base = np.r_[0, np.cumsum(counts)]
    change = np.zeros(base[-1] + 1, np.int64)
    low = np.clip(base[rows] + starts, base[rows], base[rows + 1])
    high = np.clip(base[rows] + stops + 1, base[rows], base[rows + 1])
    np.add.at(change, low, 1)
    np.add.at(change, high, -1)
    return np.cumsum(change[:-1]) > 0


def _passage_rows(window: int):
    period, _ = cover_for(window)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(b.filter(b.column("places").is_valid()) for b in batches):
            words = split_words(part.column("text"))
            row, start, stop = _places(part.column("places"))
            near = _covered(words.counts, row, start - (period - 1), stop)
            at, hashes = window_hashes(words, window)
            checks = window_hashes(words, window, seed=1)[1] >> np.uint64(32)
            at, hashes, checks = at[near[at]], hashes[near[at]], checks[near[at]]
            doc, place = _ids(part)[words.text[at]], words.place[at]
            order = np.lexsort((place, doc, checks, hashes))
            same = np.r_[False, (np.diff(hashes[order]) == 0) & (np.diff(checks[order]) == 0)]
            head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            later = (doc[order] != doc[order][head]) | (place[order] != place[order][head])
            known = np.zeros(len(order), bool)
            known[order] = later
            first, last = _runs(words.text[at[known]], place[known], 1)
            run_doc, run_start = doc[known][first], place[known][first]
            keys = _scattered(run_doc, run_start)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([hashes[~known], keys]).view(np.int64)),
                pa.array(np.concatenate([checks[~known], np.zeros_like(keys)]).astype(np.int32)),
                pa.array(np.concatenate([doc[~known], run_doc]).astype(np.int64)),
                pa.array(np.concatenate([place[~known] << 32, _run(run_start, place[known][last])])),
            ], names=["hash", "check", "doc_id", "place"])
    return rows


def _kept_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
            counts = np.array([len(t) for t in texts], np.int64)
            row, start, stop = _places(part.column("places"))
            gone = _covered(counts, row, start, stop + window - 1)
            base, kept, removed = 0, [], []
            for text in texts:
                mine = gone[base:base + len(text)]
                base += len(text)
                removed.append(int(mine.sum()))
                if removed[-1]:
                    text = [w for w, out in zip(text, mine.tolist()) if not out]
                kept.append(b" ".join(text).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(kept, pa.string()), pa.array(counts),
                 pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])
    return rows


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word in a passage of ``window`` words that also starts earlier.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Earlier means in a document
    with a smaller id, or nearer the start of the same one. Passages are judged on the texts as
    given. Returns one row per row given: ``doc_id``, ``text`` (kept words joined by one space),
    ``n_words`` and ``n_removed``. Words are separated by ASCII white space and compared exactly.

    A null, empty or short text has no passage and loses nothing. A row repeated with the same id
    is the same document and changes nothing. A row without an id stays whole and is never the
    earlier one. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = docs.where("doc_id IS NOT NULL").mapInArrow(_anchor_rows(window), ANCHORS)
    known = F.col("place") < 0
    repeated = known | (F.count(F.lit(1)).over(Window.partitionBy("anchor")) > 1)
    marks = materialize(_by_document(_where(anchors, repeated).where("doc_id IS NOT NULL")))
    passages = docs.join(marks, "doc_id", "left").mapInArrow(_passage_rows(window), PASSAGES)
    place = F.struct("doc_id", "place")
    first = F.min(F.when(~known, place)).over(Window.partitionBy("hash", "check"))
    later = _by_document(_where(passages, known | (place > first)))
    return docs.join(later, "doc_id", "left").mapInArrow(_kept_rows(window), KEPT)


def _where(df: DataFrame, condition: Column) -> DataFrame:
    """Filter by a condition that may hold window functions."""
    return df.withColumn("chosen", condition).where("chosen").drop("chosen")
