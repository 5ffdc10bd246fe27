"""Score text quality by learning from trusted texts and unlabelled web text.

Bad text has no single form, and few examples of it are known. Positive-unlabelled learning needs
none: it subtracts what trusted texts contribute to the risk of calling unlabelled text bad,
weighted by the share of good text expected there. That difference is held at zero or above, so
the model can't win by fitting the unlabelled texts one by one.

Features describe form, not topic. Each word is reduced to its shape (runs of letters, digits and
marks), hashed, and counted as a share of the text, beside the share of words that repeat the
word before or any earlier word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.labelled import held_out, ids_by_label, texts_by_label
from ledgerlens.llm.texts import slices, split_words, utf8
from ledgerlens.llm.toxicity import sigmoid

SHAPES = 1024
OTHERS = 4
STEPS = 600
TRUSTED_ROWS = 8_000
ROWS_AT_ONCE = 2_000
KEEP_SCORE = 0.3

_BYTES = np.arange(256)
_CLASS = _BYTES.astype(np.uint8)
_CLASS[ord("a"):ord("z") + 1] = ord("a")
_CLASS[ord("A"):ord("Z") + 1] = ord("A")
_CLASS[ord("0"):ord("9") + 1] = ord("0")


def _shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hashed shape of every word. Non-ASCII letters take their neighbours' class."""
    data, offsets = utf8(texts)
    shape = _CLASS[data]
    keep = np.r_[True, shape[1:] != shape[:-1]][:len(shape)] & (data < 0x80)
    keep[offsets[:-1][offsets[:-1] < len(data)]] |= data[offsets[:-1][offsets[:-1] < len(data)]] < 0x80
    bounds = np.r_[0, np.cumsum(keep)][offsets]
    short = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(shape[keep].tobytes()))
    words = split_words(short)
    return words.text, (words.hash % np.uint64(SHAPES)).astype(np.int64)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of each shape and kind of repetition."""
    n = len(texts)
    text, shape = _shapes(texts)
    out = np.bincount(text * SHAPES + shape, minlength=n * SHAPES).reshape(n, SHAPES)
    words = split_words(texts)
    again = np.r_[False, (np.diff(words.hash) == 0) & (np.diff(words.text) == 0)][:len(words.hash)]
    order = np.lexsort((words.hash, words.text))
    seen = np.r_[False, (np.diff(words.hash[order]) == 0) & (np.diff(words.text[order]) == 0)][:len(order)]
    total = np.maximum(1, words.counts)
    others = np.stack([np.bincount(words.text, again, n) / total,
                       np.bincount(words.text[order], seen, n) / total * np.minimum(1, total / 1000),
                       words.counts == 0, 1 / np.sqrt(total)], axis=1)
    return np.hstack([np.sqrt(out / np.maximum(1, out.sum(axis=1, keepdims=True))), np.sqrt(others)]).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [features(texts[k:k + ROWS_AT_ONCE]) @ self.weights + self.bias
                 for k in range(0, len(texts), ROWS_AT_ONCE)]
        return sigmoid(np.concatenate(parts).astype(np.float64))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS,
        decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with Adam.

    ``prior`` is the share of good texts expected among the unlabelled. Where the estimated risk on
    bad texts falls below zero, the step goes the other way.
    """
    used = np.flatnonzero(trusted.any(axis=0) | unlabelled.any(axis=0))
    good = np.hstack([trusted[:, used], np.ones((len(trusted), 1), np.float32)])
    mixed = np.hstack([unlabelled[:, used], np.ones((len(unlabelled), 1), np.float32)])
    w = np.zeros(len(used) + 1, np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        g, m = sigmoid(good @ w), sigmoid(mixed @ w)
        # The sigmoid loss: a text costs 1 - score if it is good, and its score if it is bad.
        bad_risk = m.mean() - prior * g.mean()
        up = prior * ((g * (1 - g)) @ good) / len(good)
        down = ((m * (1 - m)) @ mixed) / len(mixed) - up
        gradient = (down - up if bad_risk >= 0 else -down) + decay * w
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        w -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    weights = np.zeros(trusted.shape[1], np.float32)
    weights[used] = w[:-1]
    return QualityModel(weights, float(w[-1]))


def _collected(texts: DataFrame) -> np.ndarray:
    """Features of a bounded number of texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for start in range(0, len(part), ROWS_AT_ONCE):
                found = features(part.column("text")[start:start + ROWS_AT_ONCE])
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary())], names=["x"])

    found = texts.select("text").mapInArrow(rows, "x binary").toArrow()["x"]
    return np.frombuffer(b"".join(found.to_pylist()), np.float32).reshape(-1, SHAPES + OTHERS)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRUSTED_ROWS) -> QualityModel:
    """Fit the model to at most ``rows`` trusted texts and as many unlabelled ones.

    Trusted texts are labelled ``quality`` 1. Unlabelled ones are an even sample of ``docs``. The
    share of good text among them is estimated by that among labelled rows. Rows of the held-out
    fold are never used. Without any trusted text the result scores every text 0.5.
    """
    trusted = _collected(texts_by_label(docs, ids_by_label(labels, "quality", rows).where("label = 1")))
    sample = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).alias("label")).dropna()
              .where(~held_out()).orderBy(F.xxhash64("doc_id")).limit(rows).distinct())
    unlabelled = _collected(texts_by_label(docs, sample))
    prior = labels.where(~held_out()).agg(F.avg("quality")).first()[0]
    if not len(trusted) or not len(unlabelled):
        return QualityModel(np.zeros(SHAPES + OTHERS, np.float32), 0.0)
    return fit(trusted, unlabelled, float(prior))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The score, from 0 to 1, of each text being good.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per row given:
    ``doc_id`` and ``score``. Texts are read whole. A null text is scored like an empty one;
    repeated rows get equal scores.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, score double")


def drop_bad(docs: DataFrame, model: QualityModel, least: float = KEEP_SCORE) -> DataFrame:
    """``docs`` without the rows that score under ``least``. Other rows and all columns stay as they are."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(model.score(part.column("text")) >= least))

    return docs.mapInArrow(rows, docs.schema)
