import random

import pytest

from ledgerlens.llm.substring_dedup import COVERS, cover_for, remove_repeated_passages
from tests.llm.frames import documents, prose, rows


def expected(docs, window):
    """Every window of every document, looked up in a dictionary of first starts."""
    first, out = {}, []
    split = [(d, (t or "").encode().split()) for d, t in docs]
    for d, words in sorted((x for x in split if x[0] is not None), key=lambda x: x[0]):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), (d, k))
    for d, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if d is not None and first[tuple(words[k:k + window])] < (d, k):
                gone.update(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((d, kept, len(words), len(gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [20, 5])
def test_same_as_looking_up_every_window(spark, window):
    choose = random.Random(window)
    passages = [prose(900 + k, choose.choice([window, window + 1, 3 * window])) for k in range(6)]
    docs = []
    for k in range(60):
        parts = [prose(k, choose.randrange(1, 40))]
        for _ in range(choose.randrange(4)):
            parts += [choose.choice(passages), prose(choose.randrange(10**6), choose.randrange(9))]
        docs.append((k * 7 % 60, "\n".join(parts)))
    docs += [(100, None), (101, ""), (102, "one"), (103, docs[5][1]), (104, "again " * 200),
             (None, passages[2]), (105, passages[2].replace(" ", "\t \x0b")), (3000, prose(1, 30_000))]
    found = remove_repeated_passages(documents(spark, docs, extra=True), window)
    assert rows(found, "doc_id", "text", "n_words", "n_removed") == expected(docs, window)


def test_repeated_rows_are_one_document(spark):
    docs = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(1, 50))]
    assert rows(remove_repeated_passages(documents(spark, docs)), "doc_id", "n_removed") == [
        (1, 0), (1, 0), (2, 50)]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert cover_for(20)[0] == 13
