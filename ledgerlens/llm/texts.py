"""Words of whole texts as numpy arrays, for use inside Spark tasks.

Texts arrive as Arrow batches. Each function here works on a bounded slice of them, so a
task's memory follows the slice size and its longest single text, not its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASH_BLOCK = 1 << 20

_BYTES = np.arange(256)
# Any run of bytes but ASCII white space.
VISIBLE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Digits, letters and every non-ASCII character; upper case counts once it is lowered.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
                | (_BYTES >= 0x80))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
# For bytes.translate: lower-case letters and digits stay, every other ASCII byte is a space.
TO_WORDS = bytes(int(LOWER[b]) if ALPHANUMERIC[LOWER[b]] else 0x20 for b in range(256))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """The words of some texts in order: each word's text, place within it, and hash."""

    text: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    counts: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most about ``limit`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        group = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        for start, stop in pairwise(edges):
            if stop > start:
                yield batch.slice(start, stop - start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset where each begins; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span, by differences of prefix sums over short blocks."""
    hashes = np.empty(len(starts), np.uint64)
    powers, inverse = _powers(_BASE, HASH_BLOCK), _powers(_UNBASE, HASH_BLOCK)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BLOCK, side="right")))
        size = int(ends[last - 1] - base)
        if size > len(powers):
            powers, inverse = _powers(_BASE, size), _powers(_UNBASE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[base:base + size]] * powers[:size], out=sums[1:])
        at = starts[first:last] - base
        hashes[first:last] = (sums[ends[first:last] - base] - sums[at]) * inverse[at]
        first = last
    return mix(hashes)


def split_words(texts: pa.Array, inside: np.ndarray = VISIBLE, lower: bool = False) -> Words:
    """The maximal runs of ``inside`` bytes of every text, lower-casing A to Z first if asked."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    word = inside[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = word
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = word
    after[offsets] = False
    starts = np.flatnonzero(word & ~before[:-1])
    ends = np.flatnonzero(word & ~after[1:]) + 1
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(texts)), counts)
    return Words(text, np.arange(len(starts)) - first[:-1][text],
                 _span_hashes(data, starts, ends), counts)


def window_hashes(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Each window of ``size`` consecutive words of one text: index of its first word, and hash."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    base = _BASE + np.uint64(2 * seed)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= base
        total += words.hash[k:k + n]
    at = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return at, mix(total[at])
