import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import combinations, least_squares, pack_documents
from tests.llm.frames import documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made-up texts with characters that normalising, splitting or special tokens could treat apart.
ODD = ["", None, "a<|endoftext|>B it's I'M don't É éx ΣΑΣ. ß 12,5 a b c d İx ﬁ ½ ...!!", "  x  ",
       "l'été,l' été, 's,'re a'S", "日本語 text。", "one"]


@pytest.mark.parametrize("window, group", [(2048, 12_000_000), (64, 3_000)])
def test_every_token_lies_in_one_piece(spark, window, group):
    texts = ODD + [prose(k, 1 + k * k % 700) for k in range(120)] + [prose(7, 30_000)]
    tokenizer = Tokenizer.from_file(PATH)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(spark, texts, extra=True), PATH, window, group_tokens=group).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(docs) == len(texts)
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(docs[k], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        size = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert size <= window and size & (size - 1) == 0


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), PATH).count() == 0


def test_least_squares_is_optimal():
    """At the optimum no gradient is positive, and it is zero where x is."""
    a = combinations(16)
    b = np.random.default_rng(1).integers(0, 90, 16).astype(float)
    x = least_squares(a, b)
    gradient = a.T @ (b - a @ x)
    assert x.min() >= 0 and gradient.max() < 1e-6 and np.abs(gradient[x > 0]).max() < 1e-6
