import random

from ledgerlens.llm import jaccard_join
from ledgerlens.llm.components import connected_groups
from ledgerlens.llm.contamination import words_of
from ledgerlens.llm.jaccard_join import VALUES, keep_one_each, least_matches, link_similar
from tests.llm.frames import documents, prose, rows


def edited(text, seed, changes):
    """The text with some words replaced."""
    choose, words = random.Random(seed), text.split()
    for k in choose.sample(range(len(words)), changes):
        words[k] = f"new{seed}x{k}"
    return " ".join(words)


def shingles(text):
    words = words_of(text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(docs, threshold=0.8):
    """Classes from comparing all pairs."""
    sets, root = [(d, shingles(t)) for d, t in docs if d is not None], {d: d for d, _ in docs}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and len(x & y) >= threshold * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted(((d, find(d)) for d, _ in docs), key=repr)


def test_same_classes_as_comparing_all_pairs(spark):
    docs = [prose(k, 150) for k in range(30)]
    docs += [edited(docs[k % 10], k, 1 + k % 12) for k in range(80)]
    docs += [docs[3], docs[3].upper() + "!", None, "", "...", "one two", "One, two", "three", prose(9, 20_000)]
    docs = [*enumerate(docs), (1000, edited(prose(9, 20_000), 1, 100)), (None, docs[3]), (4, docs[4])]
    found = link_similar(documents(spark, docs, extra=True))
    assert rows(found, "doc_id", "class_id") == expected(docs)


def test_a_large_group_of_near_copies_is_one_class(spark):
    """Copies are like their source, though many aren't similar enough to each other."""
    base = prose(1, 300)
    texts = [base] + [edited(base, k, 5) for k in range(1, 400)]
    found = link_similar(documents(spark, texts)).collect()
    assert {r.class_id for r in found} == {0}
    assert sum(r.n_links for r in found) < 40 * len(texts)


def test_links_are_counted_as_by_comparing_all_pairs(spark, monkeypatch):
    """Near copies with different texts, in one block and in many, and copies that count once."""
    base = prose(1, 300)
    texts = [base] + [edited(base, k, k % 6) for k in range(1, 300)] + [prose(2, 60), edited(prose(2, 60), 1, 1)]
    sets = [shingles(t) for t in texts]
    distinct = {t: x for t, x in zip(texts, sets)}
    want = [(k, sum(len(x & y) >= 0.8 * len(x | y) for t, y in distinct.items() if t != texts[k]))
            for k, x in enumerate(sets)]
    assert max(n for _, n in want) > 200
    assert rows(link_similar(documents(spark, texts)), "doc_id", "n_links") == sorted(want, key=repr)
    monkeypatch.setattr(jaccard_join, "COUNTED_TEXTS", 50)
    assert rows(link_similar(documents(spark, texts)), "doc_id", "n_links") == sorted(want, key=repr)


def test_keeping_one_each(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50), None, "", edited(prose(2, 50), 1, 1)], extra=True)
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert rows(kept, "doc_id") == [(0,), (1,), (3,), (4,)]


def test_empty_table(spark):
    assert link_similar(documents(spark, [])).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    """A pair at the threshold rarely falls under the fewest matches asked for."""
    least, chance = least_matches(0.8, 1e-4), random.Random(0)
    lost = 0
    for _ in range(5000):
        hits = [chance.random() < 0.85 for _ in range(VALUES)]
        lost += any(sum(hits[:32 * (k + 1)]) < m for k, m in enumerate(least))
    assert lost < 25 and least[-1] > 0.75 * VALUES


def test_groups_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 60)] + [(61, 62), (63, 62), (63, 61),
             (61, 62), (5, 5), (None, 3)]
    found = connected_groups(spark.createDataFrame(links, "x long, y long"))
    want = [(k, 100) for k in range(100, 161)] + [(k, 7) for k in range(7, 60)] + [(k, 61) for k in (61, 62, 63)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
