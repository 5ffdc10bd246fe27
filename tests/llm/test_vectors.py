"""Vector compression and hard negatives against plain loops over made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.hard_negatives import mine_hard_negatives
from ledgerlens.llm.vector_codes import codebook_digest, compress_vectors, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n: int, size: int, seed: int = 1, clusters: int = 6, spread: float = 0.1) -> list[tuple]:
    """Vectors in tight groups, some equal, with every kind of unusable row among them."""
    choose = random.Random(seed)
    centres = [[choose.gauss(0, 1) for _ in range(size)] for _ in range(clusters)]
    rows = []
    for k in range(n):
        vector = [x + choose.gauss(0, spread) for x in centres[k % clusters]]
        rows.append((k, rows[k - 6][1] if k % 11 == 10 else vector, choose.choice([0, 1, 2, None])))
    bad = [None, [None, *vector[1:]], [math.nan, *vector[1:]], [math.inf, *vector[1:]]]
    return rows + [(n + k, vector, 1) for k, vector in enumerate(bad)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"length": F.lit("given"), "numbers": F.lit("given")})


def usable(spark, rows, scale):
    """Ids, whole numbers and labels as Spark stores the vectors."""
    return [(r.vec_id, [math.floor(scale * x) for x in r.embedding], r.label)
            for r in spark.createDataFrame(rows, SCHEMA).collect()
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]


def plain_codes(rows, parts, entries, rounds):
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in rows] for p in range(parts)]
    books = [[list(v) for v in part[:entries]] for part in cut]
    for k in range(rounds + 1):
        codes, errors = [], [0] * len(rows)
        for part, book in zip(cut, books):
            best = [min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(book)) for v in part]
            codes.append([j for _, j in best])
            errors = [e + d for e, (d, _) in zip(errors, best)]
            for j in range(len(book)) if k < rounds else ():
                mine = [v for v, (_, i) in zip(part, best) if i == j]
                book[j] = [sum(x) // len(mine) for x in zip(*mine)] if mine else book[j]
    return {(i, bytes(c), e) for (i, _, _), c, e in zip(rows, zip(*codes), errors)}, books


@pytest.mark.parametrize("n, entries, spread, size", [(400, 16, 0.02, 8), (300, 13, 1.0, 12), (9, 256, 0.1, 8)])
def test_codes_equal_plain_k_means(spark, n, entries, spread, size):
    rows = vectors(n, size, spread=spread)
    coded, books = compress_vectors(frame(spark, rows).repartition(3), entries=entries)
    want, plain_books = plain_codes(usable(spark, rows, 1024), 4, entries, 4)
    assert [b.tolist() for b in books] == plain_books
    assert {(r.vec_id, bytes(r.code), r.error) for r in coded.collect()} == want


def test_huge_components_are_exact(spark):
    rows = [(k, [1e5 * k, -3e4 * k, 7.0, 2e5], None) for k in range(12)]
    coded, _ = compress_vectors(spark.createDataFrame(rows, SCHEMA), entries=3)
    want, _ = plain_codes(usable(spark, rows, 1024), 4, 3, 4)
    assert {(r.vec_id, bytes(r.code), r.error) for r in coded.collect()} == want


def test_label_errors_put_nulls_together(spark):
    coded = spark.createDataFrame([(1, None, 5), (2, None, 7), (3, 1, 2), (4, 2, 1)], "vec_id int, label int, error long")
    assert {(r.vec_id, r.label_error) for r in with_label_errors(coded).collect()} == {(1, 12), (2, 12), (3, 2), (4, 1)}


def plain_negatives(rows, is_anchor):
    rows, found = [r for r in rows if r[2] is not None], set()
    for anchor, a, label in rows:
        if is_anchor(anchor):
            scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in rows if i != anchor)
            for p, i, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
                found |= {(anchor, i, k, j, -p, -s) for k, (s, j, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("n, spread", [(700, 0.02), (400, 1.0), (3, 0.1)])
def test_hard_negatives_equal_scoring_all(spark, n, spread):
    rows = vectors(n, 6, spread=spread)
    got = mine_hard_negatives(frame(spark, rows).repartition(3), F.col("vec_id") % 10 == 0).collect()
    want = plain_negatives(usable(spark, rows, 256), lambda i: i % 10 == 0)
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score)
                  for r in got) == sorted(want)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [], 1), (2, [], 2)]])
def test_tables_without_vectors(spark, rows):
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {r.error for r in coded.collect()} <= {0} and len(codebook_digest(books)) == 64
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0
