"""Pack tokenized documents into training sequences of one window with little padding.

Documents are packed in groups as a task reads them, so nothing is shuffled and no group needs
another. In each group full windows are cut first. The lengths of what remains form a histogram;
non-negative least squares over the shallow combinations of lengths that fill a window says how
often to use each, and those counts are rounded down and packed. What is left is packed greedily,
largest first, cutting a piece where none fits.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.texts import slices
from ledgerlens.llm.tokens import TextTokenizer

WINDOW = 2048
END_ID = 1
GROUP_TOKENS = 12_000_000
BINS = 64
PACKED = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")

Piece = tuple[int, int, int]  # length, document, start


def combinations(bins: int) -> np.ndarray:
    """Columns that count how often each bin is used by two to four bins that add up to the last."""
    found = set()
    for a in range(1, bins):
        for b in range(a, bins - a + 1):
            rest = bins - a - b
            if not rest:
                found.add((a, b))
            elif rest >= b:
                found.add((a, b, rest))
            if rest >= 2 * b:
                found.add((a, b, rest // 2, rest - rest // 2))
    columns = np.zeros((bins, len(found)))
    for k, parts in enumerate(sorted(found)):
        for part in parts:
            columns[part - 1, k] += 1
    return columns


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(b.max(initial=0)))
    for _ in range(3 * len(b)):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= tolerance:
            break
        free[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= tolerance)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            free &= x > tolerance
            x[~free] = 0
        x = trial
    return x


class Stock:
    """Pieces sorted by length, from which the best fit for a gap is taken."""

    def __init__(self, pieces: list[Piece]):
        self.pieces = sorted(pieces)

    def __len__(self) -> int:
        return len(self.pieces)

    def fit(self, room: int) -> Piece | None:
        """The longest piece of at most ``room`` tokens."""
        at = bisect_right(self.pieces, (room, float("inf"), 0))
        return self.pieces.pop(at - 1) if at else None

    def fill(self, room: int) -> Piece | None:
        """The best fit, or the head of the longest piece, whose tail stays in stock."""
        piece = self.fit(room)
        if piece is None and self.pieces:
            length, doc, start = self.pieces.pop()
            insort(self.pieces, (length - room, doc, start + room))
            piece = (room, doc, start)
        return piece


def pack_pieces(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """Sequences that hold every token of the pieces (each shorter than ``window``) once.

    All are full but the last few, whose lengths are powers of two.
    """
    stock, width = Stock(pieces), max(1, window // BINS)
    bins = window // width
    counts = np.bincount([min(bins, -(-p[0] // width)) - 1 for p in pieces], minlength=bins)
    columns = combinations(bins)
    repeats = np.floor(least_squares(columns, counts.astype(float)) + 1e-6).astype(int)
    for k in np.flatnonzero(repeats):
        sizes = np.repeat(np.arange(1, bins + 1), columns[:, k].astype(int))[::-1] * width
        for _ in range(repeats[k]):
            sequence, room = [], window
            for size in sizes[:-1].tolist():
                if piece := stock.fit(min(size, room)):
                    sequence.append(piece)
                    room -= piece[0]
            while room and (piece := stock.fit(room)):
                sequence.append(piece)
                room -= piece[0]
            if room and (piece := stock.fill(room)):
                sequence.append(piece)
                room -= piece[0]
            if room:
                stock = Stock([*stock.pieces, *sequence])
                break
            yield sequence
    left = sum(p[0] for p in stock.pieces)
    while left:
        room = size = window if left >= window else 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            piece = stock.fill(room)
            sequence.append(piece)
            room -= piece[0]
        left -= size
        yield sequence


def _pack_group(docs: list, tokens: np.ndarray, lengths: np.ndarray, window: int,
                first: int) -> tuple[pa.RecordBatch, int]:
    """All pieces of a group of documents, numbered from sequence ``first``; and the next number."""
    full, base = lengths // window, np.r_[0, np.cumsum(lengths)]
    doc = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * window
    rows = [np.stack([doc, start, np.full(len(doc), window), first + np.arange(len(doc)),
                      np.zeros(len(doc), np.int64)], axis=1)]
    first += len(doc)
    rest = lengths - full * window
    short = np.flatnonzero(rest)
    pieces = list(zip(rest[short].tolist(), short.tolist(), (full * window)[short].tolist()))
    packed = []
    for sequence in pack_pieces(pieces, window):
        offset = 0
        for length, d, s in sequence:
            packed.append((d, s, length, first, offset))
            offset += length
        first += 1
    doc, start, length, sequence, offset = np.concatenate(
        [*rows, np.array(packed, np.int64).reshape(-1, 5)]).T
    at = base[doc] + start
    ids = [tokens[a:a + n].astype("<u4").tobytes() for a, n in zip(at.tolist(), length.tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array([docs[d] for d in doc.tolist()], pa.int64()), pa.array(start), pa.array(length),
         pa.array(lengths[doc]), pa.array(sequence), pa.array(offset), pa.array(ids, pa.binary())],
        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), first


def _pack(tokenizer: str | bytes, window: int, end_id: int, group_tokens: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextTokenizer(tokenizer)
        number = TaskContext.get().partitionId() << 40
        docs, tokens, lengths, held = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            out, number = _pack_group(docs, np.concatenate(tokens), np.concatenate(lengths), window, number)
            for start in range(0, len(out), 2000):
                yield out.slice(start, 2000)

        for part in slices(batches):
            ids, counts = encoder.encode(part.column("text"))
            tokens.append(np.insert(ids, np.cumsum(counts), end_id))
            lengths.append(counts + 1)
            docs += part.column("doc_id").to_pylist()
            held += len(tokens[-1])
            if held >= group_tokens:
                yield from packed()
                docs, tokens, lengths, held = [], [], [], 0
        if docs:
            yield from packed()
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Cut and pack the tokens of every document into sequences of ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of
    a word-end BPE tokenizer file, the same on every machine; ``end_id`` follows each document.
    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian unsigned
    32-bit). Every token lies in exactly one piece. Sequences are full, but for a few per group of
    ``group_tokens`` whose lengths are powers of two.

    A null or empty text is just its end id. Repeated rows are packed as often as they come. An
    empty table gives no pieces.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(tokenizer, window, end_id, group_tokens), PACKED)
