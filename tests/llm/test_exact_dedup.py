import hashlib
from collections import defaultdict

import pytest

from ledgerlens.llm.exact_dedup import PRIME, combine, fingerprint, mark_duplicates, text_fingerprint
from tests.llm.frames import documents, prose, rows

TEXTS = [prose(1, 40), prose(2, 40), prose(1, 40), "", None, "a", "A", "a ", "é", "é", prose(1, 40),
         prose(5, 60_000), prose(5, 60_000), prose(5, 60_000) + "."]


@pytest.mark.parametrize("prime", [PRIME, 3])
def test_groups_hold_identical_texts(spark, prime):
    """A tiny prime makes different texts share fingerprints; they must be told apart."""
    groups = defaultdict(list)
    for k, text in enumerate(TEXTS):
        groups[text or ""].append(k)
    want = sorted((k, max(groups[t or ""]), len(groups[t or ""]), k == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for k, t in enumerate(TEXTS))
    found = mark_duplicates(documents(spark, TEXTS, extra=True), prime)
    assert sorted(rows(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256")) == want


def test_rows_repeated_or_without_id(spark):
    found = mark_duplicates(documents(spark, [(1, "x"), (2, "x"), (2, "x"), (None, "x"), (None, "y")]))
    assert rows(found, "doc_id", "keep_id", "group_size", "kept") == sorted(
        [(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True), (None, 2, 4, False), (None, None, 1, True)], key=repr)


def test_empty_table(spark):
    assert mark_duplicates(documents(spark, [])).count() == 0


def test_pieces_combine_to_the_whole():
    text = prose(3, 500).encode()
    whole = fingerprint(text)
    for cut in (0, 1, 77, len(text)):
        assert combine(fingerprint(text[:cut]), fingerprint(text[cut:])) == whole
    assert text_fingerprint(text, piece=13) == text_fingerprint(text)
