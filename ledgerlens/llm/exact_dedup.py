"""Find documents with identical texts by composable fingerprints.

A text's fingerprint is its bytes read as one large number, modulo a prime. Pieces are hashed on
their own and joined by length-shifted arithmetic, so a huge text is never held as a number.
Only fingerprints are shuffled to form groups. The texts of a group are then compared piece by
piece: all are equal exactly when the smallest and the largest piece at each place are the same,
which combines before the shuffle and needs no pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.texts import slices

PRIME = (1 << 89) - 1
PIECE_BYTES = 1 << 16
PIECE_CHARS = 1 << 20
PRINTS = "doc_id long, fingerprint string, text_sha256 string"


def fingerprint(piece: bytes, prime: int = PRIME) -> tuple[int, int]:
    """A piece's fingerprint and the factor that shifts another piece past it."""
    return int.from_bytes(piece) % prime, pow(256, len(piece), prime)


def combine(left: tuple[int, int], right: tuple[int, int], prime: int = PRIME) -> tuple[int, int]:
    """The fingerprint of two neighbouring pieces from their own. Associative."""
    return (left[0] * right[1] + right[0]) % prime, left[1] * right[1] % prime


def text_fingerprint(text: bytes, prime: int = PRIME, piece: int = PIECE_BYTES) -> str:
    total = (0, 1)
    for start in range(0, len(text), piece):
        total = combine(total, fingerprint(text[start:start + piece], prime), prime)
    return f"{total[0]:x}:{len(text)}"


def _print_rows(prime: int, with_text: bool):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [(t or "").encode() for t in part.column("text").to_pylist()]
            prints = pa.array([text_fingerprint(t, prime) for t in texts], pa.string())
            if with_text:
                yield pa.RecordBatch.from_arrays([prints, part.column("text")], names=["fingerprint", "text"])
            else:
                digests = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), prints, digests],
                                                 names=["doc_id", "fingerprint", "text_sha256"])
    return rows


def _unequal(docs: DataFrame, groups: DataFrame, prime: int) -> DataFrame:
    """Fingerprints that texts of different content share."""
    shared = groups.where("group_size > 1").select("fingerprint")
    texts = docs.select("text").mapInArrow(_print_rows(prime, True), "fingerprint string, text string")
    length = F.greatest(F.length("text"), F.lit(1))
    places = F.sequence(F.lit(0), ((length - 1) / PIECE_CHARS).cast("int"))
    return (texts.join(shared, "fingerprint", "left_semi")
            .withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("place", F.explode(places))
            .withColumn("piece", F.expr(f"substring(text, place * {PIECE_CHARS} + 1, {PIECE_CHARS})"))
            .groupBy("fingerprint", "place").agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
            .where("low <> high").select("fingerprint").distinct())


def mark_duplicates(docs: DataFrame, prime: int = PRIME) -> DataFrame:
    """Group documents whose texts are identical and keep the one with the largest id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per row
    given: ``doc_id``, ``keep_id`` (the id that stays), ``group_size`` (rows with this text),
    ``kept`` and ``text_sha256``. A null text counts as empty. Rows repeated with the largest id
    are all kept. Rows without an id count in ``group_size`` and stay only when no row of the
    group has an id. Texts that share a fingerprint without being equal are told apart by their
    digests. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = docs.mapInArrow(_print_rows(prime, False), PRINTS)
    groups = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("group_size"))
    unequal = _unequal(docs, groups, prime).withColumn("unequal", F.lit(True))
    split = F.when(F.col("unequal"), F.col("text_sha256")).otherwise("")
    keyed = prints.join(unequal, "fingerprint", "left").withColumn("content", split).drop("unequal")
    keep = keyed.groupBy("fingerprint", "content").agg(F.max("doc_id").alias("keep_id"),
                                                       F.count(F.lit(1)).alias("group_size"))
    return (keyed.join(keep, ["fingerprint", "content"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
