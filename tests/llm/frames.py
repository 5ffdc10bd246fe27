"""Small document tables for the corpus tests. All texts are made up."""

import random

from pyspark.sql import functions as F

WORDS = [f"{a}{b}" for a in "ba ce di fo gu ka le mi no pu".split() for b in "ran sel tim von dux".split()]


def prose(seed: int, n: int) -> str:
    """``n`` random words."""
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + str(choose.randrange(40)) for _ in range(n))


def documents(spark, texts, extra=False):
    """Texts by position; with ``extra``, columns named like those operators make."""
    rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    if extra:
        for name in ("score", "hash", "anchor", "fingerprint", "class_id", "keep", "line", "key", "n_words"):
            df = df.withColumn(name, F.lit("given"))
    return df


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)
