"""Held-out accuracy on made-up texts with made-up insults and junk."""

import random
import zlib

from ledgerlens.llm import quality, toxicity
from tests.llm.frames import documents, prose, rows


def labelled(spark, marks, column):
    return spark.createDataFrame([*enumerate(marks), (None, 1), (3, None)], f"doc_id long, {column} int")


def held_out(k):
    return zlib.crc32(str(k).encode()) % 5 == 0


def test_insults_are_found_in_held_out_texts(spark):
    marks = [k % 4 == 0 for k in range(400)]
    texts = [prose(k, 60) + (" you " + random.Random(k).choice(["grubling", "mudwit"]) if bad else "") for k, bad in enumerate(marks)]
    docs = documents(spark, [*texts, None, "", "grubling"], extra=True)
    model = toxicity.learn_toxicity(docs, labelled(spark, map(int, marks), "toxic"))
    score = dict(rows(toxicity.score_toxicity(docs, model), "doc_id", "score"))
    assert len(score) == 403 and score[400] == score[401]
    assert all((score[k] >= 0.5) == bad for k, bad in enumerate(marks) if held_out(k))


def test_junk_is_dropped_and_good_text_kept(spark):
    good = [k % 5 != 0 for k in range(400)]
    texts = [prose(k, 60) if fine else prose(k, 60).upper().replace(" ", "!! ") for k, fine in enumerate(good)]
    docs = documents(spark, texts, extra=True)
    model = quality.learn_quality(docs, labelled(spark, map(int, good), "quality"))
    kept = quality.drop_bad(docs, model)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert all((k in ids) == fine for k, fine in enumerate(good) if held_out(k))


def test_empty_tables(spark):
    none, labels = documents(spark, []), labelled(spark, [], "toxic").limit(0)
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)).count() == 0
    labels = labels.withColumnRenamed("toxic", "quality")
    assert quality.score_quality(none, quality.learn_quality(none, labels)).count() == 0
