"""Connected groups of linked items, with DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.bounded import materialize


def _least(links: DataFrame) -> DataFrame:
    """Each item ``a`` with the least of itself and the items it is linked to."""
    return links.groupBy("a").agg(F.min("b").alias("root")).select(
        "a", F.least("a", "root").alias("root"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger end has one link, and no item is a larger end here and a smaller one there."""
    ends = links.select(F.col("a").alias("item"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("item").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up + down > 1").isEmpty()


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked item, named by its least item.

    ``links`` has two columns of one type, in any order and direction, repeats included. Returns
    ``item`` and ``group`` once for every item that is linked to another; the order of the links
    and their number per item don't matter. Null ends are ignored.

    Links are rewired until each group is a star: every item's larger neighbours are moved to its
    least neighbour, then its smaller ones. Each pass keeps at most as many links as it was given,
    however many meet in one item, and long chains shrink by halves. ``links`` is read more than
    once, so it had better be stored.
    """
    left, right = links.columns
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    done = False
    while not done:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = large.join(_least(large), "a")
        links = materialize(small.select("a", F.col("root").alias("b")).unionAll(
            small.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))).distinct())
        done = _all_stars(links)
    return links.select(F.col("a").alias("item"), F.col("b").alias("group")).unionAll(
        links.select(F.col("b").alias("item"), F.col("b").alias("group")).distinct())
