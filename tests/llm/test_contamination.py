import re

import pytest

from ledgerlens.llm.contamination import drop_contaminated, find_contamination
from tests.llm.frames import documents, prose, rows

LONG, SHORT = prose(50, 45), "What is 7 x 6?"
ITEMS = [("10", LONG), ("9", prose(51, 13)), ("8", SHORT), ("7", "..."), ("6", None), (None, "x"),
         ("5", prose(51, 13) + " " + prose(52, 20)), ("4", "same " * 30), ("8", SHORT)]


def cut(text, start, stop):
    return " ".join(text.split()[start:stop])


DOCS = [None, "", LONG, prose(60, 20) + " " + cut(LONG, 3, 16).upper() + "! " + prose(61, 20),
        prose(60, 20) + " " + cut(LONG, 3, 15), "é ü " + cut(LONG, 30, 45).replace(" ", ",\n") + " ß",
        "so: WHAT is 7 × 6, what is 7 x 6", "same " * 12, "Same, " * 40, prose(51, 13) + " " + cut(prose(52, 20), 0, 3),
        prose(70, 400) + " " + cut(LONG, 0, 13), prose(80, 20_000) + " " + LONG, cut(LONG, 0, 20) + " " + cut(LONG, 5, 40)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    """Compare every window of every item with every stretch of the text."""
    mine, hit, items = words(text), set(), set()
    for item, theirs in ITEMS:
        theirs = words(theirs) if item else []
        size = min(13, len(theirs))
        windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        for k in range(len(mine) - size + 1):
            if tuple(mine[k:k + size]) in windows:
                hit.update(range(k, k + size))
                items.add(item)
    return len(mine), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(mine)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id string, text string")


@pytest.mark.parametrize("limit", [1 << 24, 300])
def test_same_as_comparing_every_window(spark, benchmark, limit):
    found = find_contamination(documents(spark, DOCS, extra=True), benchmark, automaton_bytes=limit)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()}
    assert got == {k: expected(t) for k, t in enumerate(DOCS)}


def test_spans_cut_the_passage_from_the_text_as_given(spark, benchmark):
    spans = {r.doc_id: r.spans for r in find_contamination(documents(spark, DOCS), benchmark).collect()}
    assert [DOCS[5][s.start:s.stop] for s in spans[5]] == [cut(LONG, 30, 45).replace(" ", ",\n")]


def test_dropping_keeps_clean_rows_whole(spark, benchmark):
    docs = documents(spark, DOCS, extra=True)
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {k for k, t in enumerate(DOCS) if not expected(t)[3]}


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    assert rows(find_contamination(documents(spark, ["a b"]), benchmark.limit(0)), "n_words", "n_hit") == [(2, 0)]
