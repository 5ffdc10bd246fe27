"""Score toxicity with a factorization machine over hashed terms.

A linear model adds up the weights of single terms. A factorization machine also weighs pairs, by
the product of two short vectors learnt per term, so an insult counts for more beside the mention
of a group than either does alone.

Terms are 64-bit hashes of lower-cased words, present or not. Spark counts in how many documents
of each class every term stands, and only the terms that tell the classes apart become features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.labelled import SAMPLE_ROWS, ids_by_label, texts_by_label
from ledgerlens.llm.texts import ALPHANUMERIC, slices, split_words

TERMS = 4096
FACTORS = 8
MIN_DOCUMENTS = 4
MIN_Z = 5.0
STEPS = 400


def _terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text index and term of each distinct word; places in ``vocabulary`` if one is given."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    text, term = words.text, words.hash.view(np.int64)
    if vocabulary is not None:
        if not len(vocabulary):
            return text[:0], text[:0]
        place = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
        known = vocabulary[place] == term
        text, term = text[known], place[known]
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.r_[True, (np.diff(text) != 0) | (np.diff(term) != 0)][:len(text)]
    return text[new], term[new]


@dataclass
class FactorizationMachine:
    """Bias, a weight and a vector per term of a sorted vocabulary."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, row: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``n`` rows with the given terms, and each row's vector sum."""
        sums = np.zeros((n, self.vectors.shape[1]))
        np.add.at(sums, row, self.vectors[term])
        single = self.weights[term] - 0.5 * (self.vectors[term] ** 2).sum(axis=1)
        return self.bias + np.bincount(row, single, n) + 0.5 * (sums ** 2).sum(axis=1), sums

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.raw(*_terms(texts, self.vocabulary), len(texts))[0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(vocabulary: np.ndarray, row: np.ndarray, term: np.ndarray, label: np.ndarray,
        factors: int = FACTORS, steps: int = STEPS, decay: float = 1e-3) -> FactorizationMachine:
    """Minimise the logistic loss with Adam over all rows at once. Both classes weigh the same."""
    n, m = len(label), len(vocabulary)
    start = np.random.default_rng(0).normal(0, 0.05, (m, factors))
    values = [np.zeros(1), np.zeros(m), start]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    weight = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum()))
    for step in range(1, steps + 1):
        model = FactorizationMachine(vocabulary, values[0][0], values[1], values[2])
        raw, sums = model.raw(row, term, n)
        error = weight * (sigmoid(raw) - label)
        pull = error[row]
        by_term = np.bincount(term, pull, m)
        vectors = np.stack([np.bincount(term, pull * sums[row, f], m) for f in range(factors)], axis=1)
        gradients = [np.array([error.sum()]), by_term + decay / max(1, m) * values[1],
                     vectors - by_term[:, None] * values[2] + decay / max(1, m) * values[2]]
        for k, gradient in enumerate(gradients):
            means[k] += 0.1 * (gradient - means[k])
            squares[k] += 0.01 * (gradient ** 2 - squares[k])
            change = means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-9)
            values[k] = values[k] - 0.05 * change
    return FactorizationMachine(vocabulary, float(values[0][0]), values[1], values[2])


def _vocabulary(texts: DataFrame, classes: dict[int, int], terms: int) -> np.ndarray:
    """The ``terms`` most telling terms, by the difference of their shares in the two classes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, term = _terms(part.column("text"))
            toxic = part.column("label").to_numpy()[text].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(toxic)], names=["term", "toxic"])

    ones, zeros = max(1, classes.get(1, 0)), max(1, classes.get(0, 0))
    counts = texts.mapInArrow(rows, "term long, toxic long").groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    share = (F.col("a") + F.col("b")) / (ones + zeros)
    z = (F.col("a") / ones - F.col("b") / zeros) / F.sqrt(share * (1 - share + 1e-9) * (1 / ones + 1 / zeros))
    chosen = (counts.where(F.col("a") + F.col("b") >= MIN_DOCUMENTS).select("term", F.abs(z).alias("z"))
              .where(F.col("z") >= MIN_Z).orderBy(F.desc("z"), "term").limit(terms).collect())
    return np.sort(np.array([r.term for r in chosen], np.int64))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   terms: int = TERMS) -> FactorizationMachine:
    """Fit the machine to documents labelled ``toxic`` 1 or 0, at most ``sample_rows`` of each.

    Rows of the held-out fold are never read for their label. Without labelled rows the result
    scores every text the same.
    """
    texts = texts_by_label(docs, ids_by_label(labels, "toxic", sample_rows))
    classes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    vocabulary = _vocabulary(texts, classes, terms)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, term = _terms(part.column("text"), vocabulary)
            counts = np.bincount(text, minlength=len(part))
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(term, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("label"), lists], names=["label", "terms"])

    found = texts.mapInArrow(rows, "label int, terms array<int>").toArrow()
    lists = found["terms"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) and lists.num_chunks else lists
    counts = np.array([len(x) for x in lists.to_pylist()], np.int64)
    term = np.array([t for x in lists.to_pylist() for t in x], np.int64)
    return fit(vocabulary, np.repeat(np.arange(len(counts)), counts), term, found["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The chance, from 0 to 1, that each text is toxic.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per row given:
    ``doc_id`` and ``score``. Texts of any length are read whole. A null or empty text has no terms
    and gets the score of the bias alone; repeated rows get equal scores.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, score double")
