"""Token ids of whole texts with a byte-level BPE tokenizer.

Such a tokenizer splits a text by a fixed pattern and codes every part alone. Some borders of that
pattern can be seen from two or three neighbouring characters. Texts are cut there, so that parts
recur, and each distinct part of a slice is coded once, frequent ones once per worker.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from ledgerlens.llm.texts import utf8
from ledgerlens.llm.tokens import byte_letters

REMEMBERED = 500_000
LONGEST_REMEMBERED = 40
# How a byte-level tokenizer file without a pattern of its own splits texts.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LETTER, OTHER, BREAK, LINE, VISIBLE, WIDE, MAYBE_SPACE = (np.uint8(1 << k) for k in range(7))


def _kinds() -> np.ndarray:
    """What each byte can be: an ASCII letter or another ASCII character, a break, or part of a wide one."""
    kinds = np.zeros(256, np.uint8)
    kinds[:0x80] = OTHER
    for first, last in (0x41, 0x5A), (0x61, 0x7A):
        kinds[first:last + 1] = LETTER
    kinds[0x21:0x7F] |= VISIBLE
    kinds[[0x20, 0x0A]] |= BREAK
    kinds[0x0A] |= LINE
    kinds[0x80:] = WIDE
    # First bytes of the characters among which the white space beyond ASCII lies.
    kinds[[0xC2, 0xE1, 0xE2, 0xE3]] |= MAYBE_SPACE
    return kinds


KINDS = _kinds()


def _borders(data: np.ndarray) -> np.ndarray:
    """Where a part surely begins: behind a run of letters, before a break, and behind a single line break.

    A blank belongs to the word behind it, and the last of several breaks is split off, so only what
    is certain from the characters before a place counts.
    """
    border = np.zeros(len(data), bool)
    if len(data) > 2:
        kind = KINDS[data]
        wide = kind & WIDE
        wide[1:] &= ~((kind[:-1] & MAYBE_SPACE) >> 1)
        wide[2:] &= ~((kind[:-2] & MAYBE_SPACE) >> 1)
        visible = ((kind & VISIBLE) | wide) != 0
        border[1:] = visible[:-1] & ((kind[1:] & BREAK) != 0)
        border[1:] |= (kind[:-1] & (kind[1:] >> 1) & LETTER) != 0
        border[2:] |= visible[:-2] & ((kind[1:-1] & LINE) != 0) & ((kind[2:] & VISIBLE) != 0)
    return border


class ByteTokenizer:
    """Ids of many texts at once, equal to encoding each text on its own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        of_letter = {letter: byte for byte, letter in byte_letters().items()}
        self.coder = tiktoken.Encoding("", pat_str=PATTERN, special_tokens=self.special, mergeable_ranks={
            bytes(of_letter[c] for c in token): k for token, k in described["model"]["vocab"].items()
            if token not in self.special})
        self.known: dict[str, list[int]] = {}

    def _ids(self, part: str) -> list[int]:
        found = self.known.get(part)
        if found is None:
            found = self.coder.encode(part, allowed_special="all")
            if len(part) <= LONGEST_REMEMBERED:
                self.known[part] = found
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many belong to each text. Null has none."""
        data, offsets = utf8(texts)
        border = _borders(data)
        for token in self.special:
            for k in np.flatnonzero(pc.fill_null(pc.match_substring(texts, token), False)):
                border[offsets[k]:offsets[k + 1]] = False
        border[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(border)
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.r_[starts, len(data)]), pa.py_buffer(np.ascontiguousarray(data))])
        coded = parts.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = [self._ids(part) for part in coded.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.r_[0, np.cumsum(lengths)]
        first = (np.cumsum(sizes) - sizes)[which]
        tokens = flat[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        return tokens, np.diff(ends[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> ByteTokenizer:
    """The tokenizer of a file; a worker keeps it, with the parts it knows, from task to task."""
    return ByteTokenizer(path)
