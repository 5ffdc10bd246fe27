"""Token ids of whole texts with a word-end BPE tokenizer.

Such a tokenizer drops white space, so a text's ids are those of its white-space separated parts
in order. Each distinct part of a slice is tokenized once, and frequent ones once per worker.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 400_000
# Lower-case Latin letters: normalising leaves them as they are, and they form one word.
PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
SPECIAL = "<|"


def byte_letters() -> dict[int, str]:
    """The printable stand-in of each UTF-8 byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for code points from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class TextTokenizer:
    """Ids of many texts at once, equal to encoding each text on its own."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.known: dict[str, tuple[int, ...]] = {}

    def _part(self, part: str) -> tuple[int, ...]:
        if PLAIN(part):
            word = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            return tuple(t.id for t in self.whole.model.tokenize(word))
        return tuple(self.whole.encode(part, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many belong to each text. Null has none."""
        texts = pc.fill_null(texts, "")
        special = pc.match_substring(texts, SPECIAL)
        # A letter next to a symbol is a token border already; the space only makes parts recur.
        loose = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\p{L})([^\p{L}\p{N}\p{M}\s'])", r"\1 \2")
        parts = pc.ascii_split_whitespace(pc.if_else(special, texts, loose))
        coded = parts.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = []
        for part in coded.dictionary.to_pylist():
            found = self.known.get(part)
            if found is None:
                found = self.known[part] = self._part(part) if part else ()
            ids.append(found)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        first = (np.cumsum(sizes) - sizes)[which]
        tokens = flat[np.repeat(first - (ends - lengths), lengths) + np.arange(total)]
        bounds = np.r_[0, np.cumsum(parts.value_lengths().to_numpy())]
        return tokens, np.diff(np.r_[0, ends][bounds])
