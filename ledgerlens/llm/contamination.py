"""Find benchmark passages in documents with one Aho-Corasick automaton.

A document is contaminated where ``window`` consecutive words of a test item occur in it. The
automaton holds each item once, cut into blocks so short that every window contains a whole one;
a block found in a text is extended word by word in both directions, and runs of at least a
window count. Its size therefore follows the benchmark, not the number of windows.

Texts are scanned once where they lie, without a shuffle. A benchmark too large for one automaton
is split by size into several, applied one after another within the same pass over the table.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.texts import TO_WORDS, slices

WINDOW_WORDS = 13
AUTOMATON_BYTES = 16 << 20
SHARE_HIT = 20  # contaminated from one word in this many
FOUND = ("doc_id long, n_words long, n_hit long, item_ids array<string>, "
         "spans array<struct<start:int,stop:int>>")
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

Items = list[tuple[str, list[bytes]]]


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(TO_WORDS).split()


def benchmark_parts(benchmark: DataFrame, limit: int = AUTOMATON_BYTES) -> list[Broadcast]:
    """The test items as broadcasts of at most ``limit`` bytes of text each (one item at least)."""
    context, parts, size = benchmark.sparkSession.sparkContext, [[]], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").dropna().toLocalIterator():
        words = words_of(row[1])
        size += len(row[1])
        if size > limit and parts[-1]:
            parts[-1] = context.broadcast(parts[-1])
            parts.append([])
            size = len(row[1])
        if words:
            parts[-1].append((row[0], words))
    parts[-1] = context.broadcast(parts[-1])
    return parts


class Matcher:
    """An automaton over blocks of items' words, with the places where each block stands."""

    def __init__(self, items: Items, window: int):
        self.items, self.window = items, window
        blocks = defaultdict(list)
        block = (window + 1) // 2
        for k, (_, words) in enumerate(items):
            if len(words) < window:
                blocks[tuple(words)].append((k, 0))
                continue
            for start in range(0, len(words) - block + 1, block):
                blocks[tuple(words[start:start + block])].append((k, start))
        self.automaton = ahocorasick.Automaton()
        for words, places in blocks.items():
            self.automaton.add_word(f" {b' '.join(words).decode('latin-1')} ", (len(words), places))
        if blocks:
            self.automaton.make_automaton()

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Item, first and last-but-one word of each stretch of ``words`` that an item covers."""
        if not len(self.automaton) or not words:
            return
        text = f" {b' '.join(words).decode('latin-1')} "
        ends, seen = None, {}
        for end, (size, places) in self.automaton.iter(text):
            if ends is None:
                ends = np.cumsum([len(w) + 1 for w in words])
            after = int(np.searchsorted(ends, end)) + 1
            for item, place in places:
                theirs = self.items[item][1]
                if len(theirs) < self.window:
                    yield item, after - size, after
                    continue
                shift = after - size - place
                if seen.get((item, shift), -1) >= after:
                    continue
                start, stop = after - size, after
                while start > 0 and start > shift and words[start - 1] == theirs[start - 1 - shift]:
                    start -= 1
                while stop < len(words) and stop - shift < len(theirs) and words[stop] == theirs[stop - shift]:
                    stop += 1
                seen[item, shift] = stop
                if stop - start >= self.window:
                    yield item, start, stop


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets, in the text as given, of each run of hit words."""
    data, spans = text.encode(), []
    lowered = data.lower()
    edges = [m.span() for m in WORD.finditer(lowered)]
    change = np.flatnonzero(np.diff(np.r_[0, hit.astype(np.int8), 0]))
    chars, at = 0, 0
    for first, after in zip(change[::2].tolist(), change[1::2].tolist()):
        start, stop = edges[first][0], edges[after - 1][1]
        chars += len(data[at:start].decode())
        length = len(data[start:stop].decode())
        spans.append({"start": chars, "stop": chars + length})
        chars, at = chars + length, stop
    return spans


def _hits(matchers: list[Matcher], words: list[bytes]) -> tuple[np.ndarray | None, set[str]]:
    """Which words are hit (None if none is) and the ids of the items found."""
    hit, items = None, set()
    for matcher in matchers:
        for item, start, stop in matcher.runs(words):
            hit = np.zeros(len(words), bool) if hit is None else hit
            hit[start:stop] = True
            items.add(matcher.items[item][0])
    return hit, items


def _scan(parts: list[Broadcast], window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [Matcher(part.value, window) for part in parts]
        for part in slices(batches):
            found = []
            for text in part.column("text").to_pylist():
                words = words_of(text)
                hit, items = _hits(matchers, words)
                found.append((len(words), 0 if hit is None else int(hit.sum()), sorted(items),
                              [] if hit is None else _spans(text, hit)))
            n_words, n_hit, items, spans = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(items, pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
                names=["doc_id", "n_words", "n_hit", "item_ids", "spans"])
    return rows


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Mark the words of each document that stand in a window of benchmark words.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. An item shorter than the window is one window; one without words never occurs.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``
    (sorted as strings), ``spans`` (character offsets of hit stretches) and ``contaminated`` (a
    twentieth of the words or more are hit). A null or empty text has no words and is clean;
    items without an id or text are skipped; repeated rows are scanned alike.
    """
    parts = benchmark_parts(benchmark, automaton_bytes)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan(parts, window), FOUND)
    return found.withColumn("contaminated",
                            (F.col("n_hit") > 0) & (F.col("n_hit") * SHARE_HIT >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` without its contaminated rows, by the rule of ``find_contamination``.

    Every column and every other row stays as it is, whatever the columns besides ``text``.
    """
    parts = benchmark_parts(benchmark, automaton_bytes)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [Matcher(part.value, window) for part in parts]
        for part in slices(batches):
            clean = []
            for text in part.column("text").to_pylist():
                words = words_of(text)
                hit, _ = _hits(matchers, words)
                clean.append(hit is None or int(hit.sum()) * SHARE_HIT < len(words))
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(rows, docs.schema)
