"""Pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. Documents are packed in groups as a task reads them,
so nothing is shuffled and no group needs another. Best fit gives each group a first solution. If it
takes more sequences than the lengths' lower bound, bin completion looks for a better one: it opens a
sequence with the longest piece left, tries the fillings of the rest that no other one dominates, the
least waste first, and turns back once the waste so far rules out a saving.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.byte_tokens import tokenizer_at
from ledgerlens.llm.texts import slices

WINDOW = 2048
END_ID = 0
GROUP_TOKENS = 12_000_000
SEARCH_STEPS = 50_000
PACKED = ("doc_id long, piece int, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")

Filling = tuple[int, ...]


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest sequence that still has room for it."""
    sequences, by_room, rooms = [], [[] for _ in range(window + 1)], 0
    for length in sorted(lengths, reverse=True):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = window, len(sequences)
            sequences.append([])
        sequences[k].append(length)
        by_room[room - length].append(k)
        if room > length:
            rooms |= 1 << (room - length)
    return sequences


def least_sequences(lengths: np.ndarray, window: int) -> int:
    """A lower bound: lengths over half a window need one each, and only the room beside them takes shorter ones.

    For every ``k`` up to half a window, lengths below ``k`` are left out, and those above
    ``window - k`` leave no room for the others.
    """
    sizes = np.arange(window + 1)
    count = np.bincount(lengths, minlength=window + 1)
    many, total = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * sizes)]
    k, half = np.arange(window // 2 + 1), window // 2 + 1
    middle = many[window - k + 1] - many[half]
    room = middle * window - (total[window - k + 1] - total[half])
    small = total[half] - total[k]
    return int((many[-1] - many[half] + np.maximum(0, -((room - small) // window))).max())


class BinCompletion:
    """The lengths still to be packed, and the search for fillings among them."""

    def __init__(self, lengths: list[int], window: int, steps: int):
        self.window, self.steps, self.left = window, steps, sum(lengths)
        self.counts = np.bincount(lengths, minlength=window + 1).tolist()
        self.stock = sum(1 << size for size, n in enumerate(self.counts) if n)

    def take(self, size: int) -> None:
        self.left -= size
        self.counts[size] -= 1
        if not self.counts[size]:
            self.stock ^= 1 << size

    def put(self, size: int) -> None:
        self.left += size
        self.counts[size] += 1
        self.stock |= 1 << size

    def sums(self, target: int, largest: int, n: int) -> Iterator[Filling]:
        """Each choice of ``n`` lengths in stock, none over ``largest``, that adds up to ``target``.

        A choice is out of stock while the caller holds it.
        """
        self.steps -= 1
        smallest = (self.stock & -self.stock).bit_length() - 1
        most, least = min(largest, target - smallest * (n - 1)), -(-target // n)
        fits = self.stock & ((2 << most) - 1) if most >= least else 0
        while self.steps > 0 and (size := fits.bit_length() - 1) >= least:
            fits ^= 1 << size
            self.take(size)
            if n == 1:
                yield (size,)
            elif self.stock:
                for rest in self.sums(target - size, size, n - 1):
                    yield size, *rest
            self.put(size)

    def dominated(self, filling: Filling, waste: int) -> bool:
        """Whether a longer length in stock could take the place of one, two or all of the filling's."""
        parts = {(a, a + 1) for a in filling} | {(a + b, a + b) for a, b in zip(filling, filling[1:])}
        if len(filling) > 1:
            parts.add((sum(filling), sum(filling)))
        return any((self.stock >> low) & ((1 << max(0, size + waste - low + 1)) - 1) for size, low in parts)

    def fillings(self, room: int, most_waste: int) -> Iterator[tuple[Filling, int]]:
        """The fillings of ``room`` that may be needed, with their waste, the least waste first."""
        if self.left <= room:
            rest = tuple(size for size, n in enumerate(self.counts) for _ in range(n))
            if room - self.left <= most_waste:
                for size in rest:
                    self.take(size)
                yield rest, room - sum(rest)
                for size in rest:
                    self.put(size)
            return
        smallest = (self.stock & -self.stock).bit_length() - 1
        if smallest > room:
            if room <= most_waste:
                yield (), room
            return
        for waste in range(min(most_waste, room - smallest) + 1):
            for n in range(1, (room - waste) // smallest + 1):
                for filling in self.sums(room - waste, room - waste, n):
                    if not self.dominated(filling, waste):
                        yield filling, waste
                if self.steps <= 0:
                    return

    def solve(self, sequences: int) -> list[Filling] | None:
        """All lengths in at most so many sequences, or None if there is no way or the steps run out."""
        spare, opened = sequences * self.window - self.left, []
        while self.stock:
            size = self.stock.bit_length() - 1
            self.take(size)
            opened.append([size, self.fillings(self.window - size, spare), (), 0])
            while opened:
                last = opened[-1]
                spare += last[3]
                last[2], last[3] = next(last[1], (None, 0))
                if last[2] is not None:
                    spare -= last[3]
                    break
                self.put(last[0])
                opened.pop()
            if not opened or self.steps <= 0:
                return None
        return [(size, *filling) for size, _, filling, _ in opened]


def pack_lengths(lengths: np.ndarray, window: int, steps: int = SEARCH_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each length (1 to ``window``) and its offset there, in few sequences.

    ``steps`` bounds the search for fewer sequences than best fit takes.
    """
    items = lengths.tolist()
    best, least = best_fit(items, window), least_sequences(lengths, window)
    while len(best) > least:
        search = BinCompletion(items, window, steps)
        better = search.solve(len(best) - 1)
        if better is None:
            break
        best, steps = better, search.steps
    sizes = np.array([size for one in best for size in one], np.int64)
    number = np.repeat(np.arange(len(best)), [len(one) for one in best])
    before = np.cumsum(sizes) - sizes
    first = np.searchsorted(number, number)
    given, wanted = np.argsort(sizes, kind="stable"), np.argsort(lengths, kind="stable")
    sequence, offset = np.empty_like(sizes), np.empty_like(sizes)
    sequence[wanted], offset[wanted] = number[given], (before - before[first])[given]
    return sequence, offset


def _pack_group(docs: list, tokens: np.ndarray, lengths: np.ndarray, window: int,
                first: int) -> tuple[pa.RecordBatch, int]:
    """All pieces of a group of documents, numbered from sequence ``first``; and the next number."""
    pieces = -(-lengths // window)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    head = (lengths - (pieces - 1) * window)[doc]
    start = np.where(piece == 0, 0, head + (piece - 1) * window)
    length = np.where(piece == 0, head, window)
    sequence, offset = pack_lengths(length, window)
    at = (np.cumsum(lengths) - lengths)[doc] + start
    ids = [tokens[a:a + n].astype("<u4").tobytes() for a, n in zip(at.tolist(), length.tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array([docs[d] for d in doc.tolist()], pa.int64()), pa.array(piece.astype(np.int32)), pa.array(start),
         pa.array(length), pa.array(lengths[doc]), pa.array(first + sequence), pa.array(offset),
         pa.array(ids, pa.binary())],
        names=["doc_id", "piece", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    ), first + int(sequence.max()) + 1


def _pack(tokenizer: str, window: int, end_id: int, group_tokens: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_at(tokenizer)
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


def pack_whole_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                         group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack the tokens of every document into few sequences of at most ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    byte-level BPE tokenizer file, the same on every machine; ``end_id`` follows each document. A
    document of at most ``window`` tokens stays whole. A longer one is cut into pieces of ``window``
    tokens, of which the first may be shorter. Returns one row per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (its document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` (little-endian unsigned 32-bit).

    A null or empty text is just its end id. Repeated rows are packed as often as they come. An
    empty table gives no pieces.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(tokenizer, window, end_id, group_tokens), PACKED)
