"""Current versions of rows that are delivered again when they change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Bits that mark keys, 64 to a row: at most half a million small rows are broadcast, however many keys there are.
MARKS = 1 << 25


def latest(rows: DataFrame, key: str = "entry_id", order: str = "modified") -> DataFrame:
    """One row per key: the greatest ``order`` wins."""
    cols = [c for c in rows.columns if c != key]
    return (rows.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_v"))
            .select(key, *[F.col("_v")[c].alias(c) for c in cols]))


def _marked(key: str) -> tuple[Column, Column]:
    """The row of marks that a key belongs to, and its bit there."""
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str = "entry_id",
                  order: str = "modified") -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys``, and those whose key surely isn't, without a shuffle of ``rows``.

    The first part has every row of those keys and a few others, more as the keys outnumber the marks.
    Rows without an ``order`` are in it too, as they need a comparison to be dropped.
    """
    word, bit = _marked(key)
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    joined = rows.join(F.broadcast(marks), word == F.col("_word"), "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)) | F.col(order).isNull()
    return joined.where(found).select(*rows.columns), joined.where(~found).select(*rows.columns)


def latest_of_few(rows: DataFrame, key: str = "entry_id", order: str = "modified") -> DataFrame:
    """``latest`` for wide rows of which few are ever delivered again.

    Keys alone are shuffled to find those that repeat; whole rows are only for these. The others stay in
    the order they are stored in.
    """
    repeated = rows.select(key).repartition(key).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several, single = split_by_keys(rows, repeated, key, order)
    return single.unionByName(latest(several, key, order))
