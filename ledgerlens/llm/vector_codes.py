"""Compress vectors to one byte per part, with codebooks learnt by k-means over whole numbers.

Vectors are cut into equal parts, each with its own codebook. A round assigns every part to the
nearest entry of its codebook and moves each entry to the mean of its parts. Two trees do the
assignment: one over the parts of a batch, one over the entries. Pairs of nodes are split side by
side. Distance bounds between their boxes rule out entries for a whole node of parts; a node left
with one entry is assigned as a whole from its cached sum, and only parts of undecided leaves are
compared, in whole numbers, with the entries left to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.llm.vectors import finite, matrix, whole_numbers, workable

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
LEAF = 32


@dataclass
class Tree:
    """Points in an order in which every node is a range; the last level's nodes are the leaves."""

    order: np.ndarray
    levels: list[np.ndarray]

    def boxes(self, points: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest coordinates of each node of a level."""
        ordered, starts = points[self.order], self.levels[level][:-1]
        return np.minimum.reduceat(ordered, starts), np.maximum.reduceat(ordered, starts)


def build_tree(points: np.ndarray, leaf: int) -> Tree:
    """Halve the points at the median of their widest coordinate until nodes hold at most ``leaf``."""
    order, levels = np.arange(len(points)), [np.array([0, len(points)])]
    while len(points) > leaf << (len(levels) - 1):
        edges = levels[-1]
        if points.shape[1]:
            for a, b in pairwise(edges.tolist()):
                inside = points[order[a:b]]
                axis = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
                order[a:b] = order[a:b][np.argsort(inside[:, axis], kind="stable")]
        levels.append(np.sort(np.r_[edges, (edges[:-1] + edges[1:]) // 2]))
    return Tree(order, levels)


def _gaps(low: np.ndarray, high: np.ndarray, other_low: np.ndarray,
          other_high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest squared distance between the points of paired boxes."""
    nearest = np.maximum(0, np.maximum(low - other_high, other_low - high))
    farthest = np.maximum(high - other_low, other_high - low)
    return (nearest * nearest).sum(axis=1), (farthest * farthest).sum(axis=1)


def candidates(tree: Tree, points: np.ndarray, entry_tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For each leaf of the points, which entries may be the nearest to one of its points."""
    depth = max(len(tree.levels), len(entry_tree.levels))
    alive = np.ones((1, 1), bool)
    for step in range(depth):
        level, entry_level = min(step, len(tree.levels) - 1), min(step, len(entry_tree.levels) - 1)
        if step:
            if level == step:
                alive = np.repeat(alive, 2, axis=0)
            if entry_level == step:
                alive = np.repeat(alive, 2, axis=1)
        low, high = tree.boxes(points, level)
        entry_low, entry_high = entry_tree.boxes(entries, entry_level)
        node, other = np.nonzero(alive)
        near, far = _gaps(low[node], high[node], entry_low[other], entry_high[other])
        reach = np.minimum.reduceat(far, np.searchsorted(node, np.arange(len(alive))))
        alive[node, other] = near <= reach[node]
    found = np.zeros((len(alive), len(entries)), bool)
    found[:, entry_tree.order] = np.repeat(alive, np.diff(entry_tree.levels[-1]), axis=1)
    return found


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point (ties: the first) and each entry's sum and number of points.

    Also returns the squared distances.
    """
    tree, entry_tree = build_tree(points, LEAF), build_tree(entries, 1)
    found = candidates(tree, points, entry_tree, entries)
    ordered = points[tree.order]
    edges = tree.levels[-1]
    cached = np.add.reduceat(ordered, edges[:-1]) if points.shape[1] else np.zeros((len(found), 0))
    code = np.empty(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    squares = (entries * entries).sum(axis=1)
    sure = found.sum(axis=1) == 1
    for k, (a, b) in enumerate(pairwise(edges.tolist())):
        left = np.flatnonzero(found[k])
        if sure[k]:
            code[tree.order[a:b]] = left[0]
            sums[left[0]] += cached[k]
            counts[left[0]] += b - a
        else:
            inside = ordered[a:b]
            chosen = left[np.argmin(squares[left] - 2 * (inside @ entries[left].T), axis=1)]
            code[tree.order[a:b]] = chosen
            np.add.at(sums, chosen, inside)
            np.add.at(counts, chosen, 1)
    apart = points - entries[code]
    return code, (apart * apart).sum(axis=1), sums, counts


def _cut(size: int, parts: int) -> list[tuple[int, int]]:
    return list(pairwise(size * k // parts for k in range(parts + 1)))


def _part_sums(books: list[np.ndarray], parts: list[tuple[int, int]]):
    """Per batch: each entry's count of parts and their sum, one row per number."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = workable(matrix(batch.column("numbers")))
            for k, (book, (a, b)) in enumerate(zip(books, parts)):
                _, _, sums, counts = nearest_entries(values[:, a:b], book.astype(values.dtype))
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), k, np.int32)), pa.array(used.astype(np.int32)),
                     pa.array(counts[used]), pa.array(sums[used].astype(np.int64).tolist(), pa.list_(pa.int64()))],
                    names=["part", "entry", "n", "sums"])
    return rows


def _codes(books: list[np.ndarray], parts: list[tuple[int, int]]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = workable(matrix(batch.column("numbers")))
            found = [nearest_entries(values[:, a:b], book.astype(values.dtype))[:2]
                     for book, (a, b) in zip(books, parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(error)], names=["vec_id", "label", "code", "error"])
    return rows


def learn_codebooks(numbers: DataFrame, size: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part, from the vectors with the smallest ids and ``rounds`` rounds of k-means.

    ``numbers`` has ``vec_id`` and ``numbers``, an array of ``size`` whole numbers. A round brings
    ``parts * entries`` sums to the driver, whatever the number of vectors.
    """
    first = numbers.orderBy("vec_id", "numbers").limit(entries).collect()
    first = np.array([r.numbers for r in first], np.int64).reshape(len(first), size)
    cuts = _cut(size, parts)
    books = [first[:, a:b].copy() for a, b in cuts]
    for _ in range(rounds if len(first) else 0):
        sums = numbers.select("numbers").mapInArrow(
            _part_sums(books, cuts), "part int, entry int, n long, sums array<long>")
        total = sums.select("part", "entry", "n", F.posexplode("sums").alias("at", "x")).groupBy(
            "part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
        for part, entry, at, n, x in total.collect():
            books[part][entry, at] = x // n
    return books


def compress_vectors(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """The code of every vector, and the codebooks (one matrix of entries per part).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Components
    become ``floor(scale * x)``. ``entries`` is at most 256. Returns per vector ``vec_id``, ``label``,
    ``code`` (one byte per part) and ``error``, the squared distance to what the code stands for.

    Rows whose vector is null or has null or infinite components or NaN are left out, and so are
    those of another length than the vector with the smallest id. With fewer vectors than ``entries``,
    codebooks are as short. Repeated rows are coded alike. An empty table gives no rows and empty
    codebooks.
    """
    kept = vectors.where(finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", whole_numbers("embedding", scale).alias("numbers"))
    first = kept.orderBy("vec_id", "numbers").select(F.size("numbers").alias("size")).first()
    size = first.size if first else 0
    numbers = materialize(kept.where(F.size("numbers") == size))
    books = learn_codebooks(numbers, size, parts, entries, rounds)
    label = numbers.schema["label"].dataType.simpleString()
    return numbers.mapInArrow(_codes(books, _cut(size, parts)),
                              f"vec_id long, label {label}, code binary, error long"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all whole numbers of the codebooks, by part and entry, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Coded vectors with ``label_error``, the summed error of all vectors of their label; nulls share one."""
    coded = materialize(coded)
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")
