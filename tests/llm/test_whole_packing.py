import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.byte_tokens import ByteTokenizer
from ledgerlens.llm.whole_packing import best_fit, least_sequences, pack_lengths, pack_whole_documents
from tests.llm.frames import documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# Made-up texts with white space, contractions and special tokens that splitting could treat apart.
ODD = ["", None, "a<|endoftext|>B it's I'M  don't É éx. ß 12,5 a b   c d  e ½ ...!!", "  x  ", "x\n\n  b\t c\n\n\nd\ne",
       "l'été,l' été  , 's,'re a'S\n", "日本語 text。 b  c　 d", "x\x00 y\x1f z\x0b q\x85 r  s", "one"]


def fewest(lengths: list[int], window: int) -> int:
    """The fewest sequences, by trying every way to share out the lengths."""
    best = len(lengths)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) < best and k == len(lengths):
            best = len(rooms)
        elif len(rooms) < best:
            for room in {r for r in rooms if r >= lengths[k]}:
                rest = rooms.copy()
                rest[rest.index(room)] -= lengths[k]
                place(k + 1, rest)
            place(k + 1, [*rooms, window - lengths[k]])

    place(0, [])
    return best


def test_ids_equal_encoding_each_text_alone():
    texts = ODD + [prose(k, 30) for k in range(20)]
    ids, counts = ByteTokenizer(PATH).encode(pa.array(texts))
    whole = Tokenizer.from_file(PATH)
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_as_few_sequences_as_any_packing():
    choose, improved = random.Random(3), 0
    for k in range(300):
        window = choose.choice([10, 20, 50, 100])
        low, high = (1, window) if k % 2 else (window // 6 + 1, window // 2 + 2)
        lengths = [choose.randint(low, high) for _ in range(choose.randint(1, 12))]
        sequence, offset = pack_lengths(np.array(lengths), window)
        want = fewest(sorted(lengths, reverse=True), window)
        assert least_sequences(np.array(lengths), window) <= want == len(set(sequence.tolist()))
        improved += len(best_fit(lengths, window)) > want
        for one in set(sequence.tolist()):
            inside = sorted((o, n) for o, n, s in zip(offset.tolist(), lengths, sequence.tolist()) if s == one)
            ends = np.cumsum([n for _, n in inside])
            assert [o for o, _ in inside] == [0, *ends[:-1].tolist()] and ends[-1] <= window
    assert improved


@pytest.mark.parametrize("window, group", [(2048, 12_000_000), (64, 3_000)])
def test_documents_stay_whole_where_they_fit(spark, window, group):
    texts = ODD + [prose(k, 1 + k * k % 700) for k in range(120)] + [prose(7, 30_000)]
    tokenizer = Tokenizer.from_file(PATH)
    docs, sequences = defaultdict(list), defaultdict(int)
    for r in pack_whole_documents(documents(spark, texts, extra=True), PATH, window, group_tokens=group).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id] += r.length
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(docs[k], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // window)))
        assert {r.length for r in pieces[1:]} <= {window}
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    assert max(sequences.values()) <= window


def test_empty_table_and_repeated_rows(spark):
    assert pack_whole_documents(documents(spark, []), PATH).count() == 0
    twice = pack_whole_documents(documents(spark, [(1, "same words")] * 2).coalesce(1), PATH).collect()
    assert len(twice) == 2 and len({r.sequence_id for r in twice}) == 1
