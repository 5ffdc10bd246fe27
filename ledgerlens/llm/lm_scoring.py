"""Score documents by cross-entropy difference between two language models.

One model is counted from trusted texts, the other from the whole corpus. Both predict each token from
the one before it, over one shared vocabulary: that of a given tokenizer. A document's score is the
mean difference of their losses: the higher, the more it reads like the trusted texts and unlike the
corpus at large.

Pairs of tokens are counted from every text and stay in a table that grows with the corpus. The most
common pairs, of a bounded number, are looked up where a document is read; documents meet the table only
by their other pairs, so no pair brings a large share of all rows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.llm.texts import slices
from ledgerlens.llm.tokens import TextTokenizer

# Stands before a text's first token. Ids lie below it, so a pair fits in 32 bits.
START = 0xFFFF
COMMON_PAIRS = 1_000_000
SUMS = "n_tokens long, loss double, trusted_loss double"


def _tokenized(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of the text as little-endian 16-bit numbers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextTokenizer(tokenizer_path)
        if tokenizer.whole.get_vocab_size() > START:
            raise ValueError(f"the vocabulary has more than {START} tokens")
        for part in slices(batches):
            ids, counts = tokenizer.encode(part.column("text"))
            ends = np.r_[0, 2 * np.cumsum(counts)].astype(np.int32)
            tokens = pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.astype("<u2").tobytes())])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], names=["doc_id", "tokens"])

    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, tokens binary")


def token_pairs(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index of each token, and the pair it forms with the one before it: that one's id in the upper half."""
    sizes = np.fromiter((len(t) // 2 for t in tokens.to_pylist()), np.int64, len(tokens))
    ids = np.frombuffer(b"".join(tokens.to_pylist()), "<u2").astype(np.uint32)
    before = np.r_[np.uint32(START), ids[:-1]][:len(ids)].astype(np.uint32)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return np.repeat(np.arange(len(tokens)), sizes), ((before << np.uint32(16)) | ids).view(np.int32)


def _count(tokenized: DataFrame) -> DataFrame:
    """How often each pair of tokens occurs, over parts of all texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "tokens"):
            pairs, n = np.unique(token_pairs(part.column("tokens"))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    return tokenized.select("tokens").mapInArrow(rows, "pair int, n long")


def _smoothed(seen: Column, total: Column, kinds: Column, prior: Column) -> Column:
    """Witten-Bell: the prior weighs as much as there are different tokens seen in that place."""
    return F.when(total > 0, (seen + kinds * prior) / (total + kinds)).otherwise(prior)


def _losses(tokenized: DataFrame, trusted: DataFrame) -> DataFrame:
    """``n``, ``loss`` and ``trusted_loss`` of each pair: of its second token after the first, under both models.

    Single tokens serve as the prior of pairs. All tokens of the corpus are equally likely at first, and
    the trusted model starts from the corpus, so that a token it hasn't seen costs the same, rare or not.
    """
    counts = _count(tokenized).withColumn("t", F.lit(0).cast("long")).unionAll(
        _count(trusted).select("pair", F.lit(0).cast("long"), "n"))
    pairs = materialize(counts.groupBy("pair").agg(F.sum("n").alias("n"), F.sum("t").alias("t")))
    pairs = pairs.select("*", F.col("pair").bitwiseAND(0xFFFF).alias("token"), F.shiftrightunsigned("pair", 16).alias("before"))
    tokens = materialize(pairs.groupBy("token").agg(F.sum("n").alias("token_n"), F.sum("t").alias("token_t")))
    total = tokens.agg(F.sum("token_n").alias("n"), F.sum("token_t").alias("t"), F.count(F.lit(1)).alias("kinds"),
                       F.count_if(F.col("token_t") > 0).alias("trusted_kinds")).first()
    kinds = max(1, total.kinds)
    chance = _smoothed(F.col("token_n"), F.lit(total.n or 0), F.lit(kinds), F.lit(1 / kinds))
    tokens = tokens.withColumn("chance", chance).select("token", "chance", _smoothed(
        F.col("token_t"), F.lit(total.t or 0), F.lit(total.trusted_kinds), F.col("chance")).alias("trusted_chance"))
    places = materialize(pairs.groupBy("before").agg(
        F.sum("n").alias("before_n"), F.sum("t").alias("before_t"), F.count_if(F.col("n") > 0).alias("kinds"),
        F.count_if(F.col("t") > 0).alias("trusted_kinds")))
    # Both tables have at most one row for each 16-bit number.
    return pairs.join(F.broadcast(tokens), "token").join(F.broadcast(places), "before").select(
        "pair", "n", (-F.log(_smoothed(F.col("n"), F.col("before_n"), F.col("kinds"), F.col("chance")))).alias("loss"),
        (-F.log(_smoothed(F.col("t"), F.col("before_t"), F.col("trusted_kinds"), F.col("trusted_chance"))))
        .alias("trusted_loss"))


def _most_common(losses: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Pairs in order and their losses, for as many of the most common pairs as ``limit`` allows."""
    level = F.floor(8 * F.log2("n"))
    least, room = None, limit
    for found, n in sorted(map(tuple, losses.where("n > 0").groupBy(level).count().collect()), reverse=True):
        room -= n
        if room < 0:
            break
        least = found
    table = losses.where(F.lit(False) if least is None else (F.col("n") > 0) & (level >= least)).select(
        "pair", "loss", "trusted_loss").toArrow()
    pairs, *values = (table[c].to_numpy() for c in table.column_names)
    order = np.argsort(pairs)
    return pairs[order], *[v[order] for v in values]


def _partly_scored(tokenized: DataFrame, common: tuple[np.ndarray, ...]) -> DataFrame:
    """Per text: its tokens, its summed losses over common pairs, and its other pairs in ``rest``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *losses = common
        for part in slices(batches, "tokens"):
            text, pairs = token_pairs(part.column("tokens"))
            at = np.searchsorted(known, pairs)
            hit = np.r_[known, 0][at] == pairs if len(known) else np.zeros(len(pairs), bool)
            hit &= at < len(known)
            sums = [np.bincount(text[hit], v[at[hit]], len(part)).astype(float) for v in losses]
            ends = np.r_[0, np.cumsum(np.bincount(text[~hit], minlength=len(part)))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.bincount(text, minlength=len(part))), *map(pa.array, sums),
                 pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(pairs[~hit]))],
                names=["doc_id", "n_tokens", "loss", "trusted_loss", "rest"])

    return tokenized.mapInArrow(rows, f"doc_id long, {SUMS}, rest array<int>")


def score_by_difference(docs: DataFrame, trusted: DataFrame, tokenizer_path: str,
                        common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Cross-entropy under a model of all ``docs`` less that under a model of ``trusted`` texts.

    Both have ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of ``docs``:
    ``doc_id``, ``n_tokens``, ``loss`` and ``trusted_loss`` (nats per token) and ``score``, their
    difference. A text without tokens scores 0. Repeated rows count as often as they come and score the
    same. With no trusted text its model is that of single tokens in the corpus.

    ``common_pairs`` bounds the table that every task holds; it doesn't change the scores.
    """
    tokenized = materialize(_tokenized(docs, tokenizer_path))
    losses = _losses(tokenized, _tokenized(trusted, tokenizer_path))
    parts = materialize(_partly_scored(tokenized, _most_common(losses, common_pairs)).withColumn(
        "row", F.monotonically_increasing_id()))
    rest = parts.select("row", F.explode("rest").alias("pair")).join(losses.drop("n"), "pair")
    sums = parts.select("row", "doc_id", "n_tokens", "loss", "trusted_loss").unionByName(
        rest.drop("pair"), allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        *[F.sum(c).alias(c) for c in ("loss", "trusted_loss")])
    means = sums.select("doc_id", "n_tokens", *[
        (F.col(c) / F.greatest("n_tokens", F.lit(1))).alias(c) for c in ("loss", "trusted_loss")])
    return means.withColumn("score", F.col("loss") - F.col("trusted_loss"))
