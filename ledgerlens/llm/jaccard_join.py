"""Link documents whose sets of word n-grams are similar, and group them.

Equal texts are merged first. Each remaining text gets MinHash values; texts that agree on all
values of one of ``KEYS`` small selections share a bucket. Pairs from buckets are compared on two
bits of each value, block by block: a pair is dropped once its chance of reaching the threshold,
given the matches so far, is below a tolerance. The pairs left are verified exactly on their n-grams.

Groups are found without expanding them into all their pairs. First every member of a bucket is compared
with one of its members only, and what belongs together by then needs no further comparison. After that
each text outside its bucket's largest group is compared with all members of other groups, and no
promising pair found so is left unverified.

The links of each text are counted afterwards, exactly and within its group. A group is cut into blocks
of bounded size; each pair of blocks is one piece of work and returns only a sum per text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions.bounded import materialize
from ledgerlens.llm.components import connected_groups
from ledgerlens.llm.texts import ALPHANUMERIC, TO_WORDS, mix, slices, split_words, window_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
VALUES = 256
KEYS, KEY_VALUES = 50, 7
TOLERANCE = 1e-4
# A 64-bit number holds two bits of each of 32 values.
BLOCK = 32
# Texts and bytes of a group that are compared with as many others in one piece, about.
COUNTED_TEXTS, COUNTED_BYTES = 1024, 4 << 20
COUNTED_SHINGLES = 4096
SKETCH = [f"sketch{k}" for k in range(VALUES // BLOCK)]

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)
_SELECTIONS = np.array([_RANDOM.choice(VALUES, KEY_VALUES, replace=False) for _ in range(KEYS)])


def _contents(texts: pa.Array) -> list[bytes]:
    """A digest of each text's lower-cased words. Texts with the same words in order share it."""
    return [hashlib.blake2b(b" ".join((t or "").encode().translate(TO_WORDS).split()), digest_size=16).digest()
            for t in texts.to_pylist()]


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each n-gram. A shorter text's words form one."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    at, hashes = window_hashes(words, size)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if not len(short):
        return text, hashes
    ends = np.cumsum(words.counts)
    whole = [mix(np.sum(words.hash[ends[t] - words.counts[t]:ends[t]]
                        * np.arange(1, 2 * words.counts[t], 2, dtype=np.uint64), keepdims=True))[0] for t in short]
    text, hashes = np.concatenate([text, short]), np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.argsort(text, kind="stable")
    return text[order], hashes[order]


def signatures(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the texts that have words, and their MinHash values, one row each."""
    text, hashes = _shingles(texts, size)
    first = np.flatnonzero(np.r_[True, np.diff(text) != 0][:len(text)])
    values = np.empty((len(first), VALUES), np.uint32)
    for k, factor in enumerate(_FACTORS if len(first) else []):
        values[:, k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), first)
    return text[first], values


def bucket_keys(values: np.ndarray) -> np.ndarray:
    """One key for each selection of values, per text."""
    keys = np.broadcast_to(np.arange(KEYS, dtype=np.uint64), (len(values), KEYS)).copy()
    for k in range(KEY_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, _SELECTIONS[:, k]])
    return keys.view(np.int64)


def sketches(values: np.ndarray) -> np.ndarray:
    """Two bits of every value, packed in order into 64-bit numbers, per text."""
    bits = (values & np.uint32(3)).astype(np.uint64).reshape(len(values), len(SKETCH), BLOCK)
    return np.bitwise_or.reduce(bits << np.arange(0, 2 * BLOCK, 2, dtype=np.uint64), axis=2).view(np.int64)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each block of values: the fewest matches with which a pair stays.

    Two bits match with chance 1/4 + 3/4 s at similarity s. With every s equally likely beforehand,
    m matches in n values leave the chance P(Binomial(n + 1, p) <= m) / P(Binomial(n + 1, 1/4) <= m)
    that s is at least the threshold, where p is the chance of a match at the threshold.
    """
    def at_most(m: int, n: int, p: float) -> float:
        return sum(comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(m + 1))

    at_threshold = 0.25 + 0.75 * threshold
    return [next(m for m in range(n + 1)
                 if at_most(m, n + 1, at_threshold) >= tolerance * at_most(m, n + 1, 0.25))
            for n in range(BLOCK, VALUES + 1, BLOCK)]


def _promising(threshold: float, tolerance: float) -> Column:
    """Whether a pair of sketches stays after every block."""
    stays, matches = F.lit(True), F.lit(0)
    for name, fewest in zip(SKETCH, least_matches(threshold, tolerance)):
        differ = F.col(name).bitwiseXOR(F.col(f"other_{name}"))
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(0x5555555555555555)
        matches = matches + BLOCK - F.bit_count(differ)
        stays = stays & (matches >= fewest)
    return stays


def _signature_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at, values = signatures(part.column("text"), size)
            part = part.take(pa.array(at))
            keys = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * KEYS,
                                            bucket_keys(values).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(_contents(part.column("text")), pa.binary()), keys,
                 *[pa.array(column) for column in sketches(values).T]], names=["doc_id", "content", "keys", *SKETCH])
    return rows


def _content_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(_contents(part.column("text")), pa.binary())], names=["doc_id", "content"])


def _similar_rows(size: int, threshold: float):
    def sets(texts: pa.Array) -> list[np.ndarray]:
        text, hashes = _shingles(texts, size)
        return np.split(hashes, np.searchsorted(text, np.arange(1, len(texts))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            similar = []
            for a, b in zip(sets(part.column("text_a")), sets(part.column("text_b"))):
                a, b = np.unique(a), np.unique(b)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(shared >= threshold * (len(a) + len(b) - shared) - 1e-9)
            yield part.select(["a", "b"]).filter(pa.array(similar))
    return rows


def _others(members: DataFrame) -> DataFrame:
    """The columns of bucket members renamed, to stand beside other members of the same key."""
    return members.select("key", *[F.col(c).alias(f"other_{c}") for c in members.columns if c != "key"])


def _with_one_each(buckets: DataFrame) -> DataFrame:
    """Every member of a bucket beside the one that shares most buckets with others."""
    leaders = buckets.groupBy("key").agg(F.max(F.struct("weight", "node", *SKETCH)).alias("leader")).select(
        "key", "leader.*")
    return buckets.join(_others(leaders), "key").where(F.col("node") != F.col("other_node"))


def _unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold several groups, with their ``group`` and the largest one, ``main``."""
    grouped = buckets.join(groups.withColumnRenamed("item", "node"), "node", "left").withColumn(
        "group", F.coalesce("group", "node"))
    main = (grouped.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
            .agg(F.max(F.struct("n", "group")).alias("most"), F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("key", F.col("most.group").alias("main")))
    return materialize(grouped.join(main, "key"))


def _verify(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs that are similar by their texts, larger id first."""
    pairs = pairs.select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")), end)
    return materialize(pairs.mapInArrow(_similar_rows(size, threshold), "a long, b long").distinct())


def _similar_groups(buckets: DataFrame, texts: DataFrame, size: int, threshold: float, tolerance: float) -> DataFrame:
    """The group of every text that is similar to another, directly or through others."""
    promising = _promising(threshold, tolerance)
    links = _verify(_with_one_each(buckets).where(promising), texts, size, threshold)
    groups = connected_groups(links)
    members = _unsettled(buckets, groups)
    between = members.where(F.col("group") != F.col("main")).join(_others(members), "key").where(
        (F.col("group") != F.col("other_group"))
        & ((F.col("other_group") == F.col("main")) | (F.col("node") < F.col("other_node"))))
    found = _verify(between.where(promising), texts, size, threshold)
    if found.isEmpty():
        return groups
    joined = materialize(found.unionAll(groups.where("item <> group")))
    return connected_groups(joined)


def similar_counts(text: np.ndarray, hashes: np.ndarray, left: np.ndarray, right: np.ndarray,
                   threshold: float) -> np.ndarray:
    """For each text how many others are similar to it, over the pairs of a ``left`` and a ``right`` one.

    ``text`` and ``hashes`` are the distinct n-grams of each text; ``left`` and ``right`` hold indexes
    of texts, and are either the same or have none in common.
    """
    total = len(left) if left is right else len(left) + len(right)
    sizes = np.bincount(text, minlength=total)
    _, column, found = np.unique(hashes, return_inverse=True, return_counts=True)
    # N-grams of one text only are in no intersection.
    several = found[column] > 1
    text, column = text[several], (np.cumsum(found > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COUNTED_SHINGLES):
        a, b = np.searchsorted(column, [start, start + COUNTED_SHINGLES])
        present = np.zeros((total, COUNTED_SHINGLES), np.float32)
        present[text[a:b], column[a:b] - start] = 1
        shared += present[left] @ present[right].T
    similar = shared >= threshold * (sizes[left][:, None] + sizes[right] - shared.astype(np.float64)) - 1e-9
    counts = np.zeros(total, np.int64)
    if left is right:
        np.fill_diagonal(similar, False)
    else:
        counts[right] = similar.sum(axis=0)
    counts[left] += similar.sum(axis=1)
    return counts


def _counted(size: int, threshold: float):
    def count(table: pa.Table) -> pa.Table:
        # Repeated rows are one text.
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(first)).combine_chunks()
        text, hashes = _shingles(table["text"].combine_chunks(), size)
        pairs = np.unique(np.rec.fromarrays([text, hashes], names="text,hash"))
        own, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        left = np.flatnonzero(own == low)
        right = left if low[0] == high[0] else np.flatnonzero(own == high)
        return pa.table({"node": nodes, "n": similar_counts(pairs.text, pairs.hash, left, right, threshold)})
    return count


def _links(groups: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """How many texts of its group each text is similar to: ``node`` and ``n_links``."""
    grouped = groups.select(F.col("item").alias("node"), "group")
    members = texts.join(grouped, "node")
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("n") / COUNTED_TEXTS, F.col("bytes") / COUNTED_BYTES)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pieces = (members.join(sizes.select("group", blocks.alias("blocks")), "group")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .select("group", "node", "text", "block", other)
              .select("group", "node", "text", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    counts = pieces.groupBy("group", "low", "high").applyInArrow(_counted(size, threshold), "node long, n long")
    return counts.groupBy("node").agg(F.sum("n").alias("n_links"))


def _grouped(docs: DataFrame, threshold: float, shingle_words: int,
             tolerance: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document with the ``node`` of its distinct text, the groups of nodes, and the texts that may be similar."""
    known = docs.where("doc_id IS NOT NULL")
    columns = ["keys", *SKETCH]
    types = ", ".join(["doc_id long, content binary, keys array<long>", *[f"{c} long" for c in SKETCH]])
    nodes = materialize(
        known.mapInArrow(_signature_rows(shingle_words), types).groupBy("content")
        .agg(F.min("doc_id").alias("node"), F.first(F.struct(*columns)).alias("values"))
        .select("content", "node", "values.*"))
    # Both sides of the join read one shuffle by key.
    keys = nodes.select("node", F.explode("keys").alias("key")).repartition("key")
    sizes = keys.groupBy("key").agg(F.count("node").alias("size")).where("size > 1")
    shared = materialize(keys.join(sizes, "key"))
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    buckets = materialize(shared.select("key", "node").join(
        weights.join(nodes.select("node", *SKETCH), "node"), "node"))
    texts = materialize(known.withColumnRenamed("doc_id", "node").join(
        shared.select("node").distinct().hint("merge"), "node", "left_semi"))
    groups = materialize(_similar_groups(buckets, texts, shingle_words, threshold, tolerance))
    members = docs.mapInArrow(_content_rows, "doc_id long, content binary").join(
        nodes.select("content", "node"), "content", "left")
    return members.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")), groups, texts


def link_similar(docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS,
                 tolerance: float = TOLERANCE) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least ``threshold``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Similarity is that of the sets
    of ``shingle_words`` consecutive lower-cased words; a shorter text's words count as one n-gram.
    Returns one row per row given: ``doc_id``, ``class_id`` (the least id of the group),
    ``text_id`` (the least id among documents with the same words) and ``n_links`` (how many texts
    with other words are similar to this one; copies of a text count once).

    Documents with the same words always share a group. A null text, or one without words, belongs
    to no group, and neither does a row without an id: ``class_id`` is its own id and ``n_links``
    0. Repeated rows get equal results. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members, groups, texts = _grouped(docs, threshold, shingle_words, tolerance)
    linked = groups.withColumnRenamed("item", "node").join(_links(groups, texts, shingle_words, threshold), "node")
    return members.join(linked, "node", "left").select(
        "doc_id", F.coalesce("group", "node", "doc_id").alias("class_id"), F.coalesce("node", "doc_id").alias("text_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group of ``link_similar``: the one with the least id.

    Documents without words or without an id stay. Repeated rows of the kept document all stay.
    Columns besides ``doc_id`` and ``text`` may have any name.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members, groups, _ = _grouped(known, threshold, SHINGLE_WORDS, TOLERANCE)
    gone = members.join(groups.withColumnRenamed("item", "node"), "node", "left").where(
        F.col("doc_id") != F.coalesce("group", "node")).select("doc_id").distinct()
    return docs.join(gone.withColumnRenamed("doc_id", "_gone"), F.col("doc_id") == F.col("_gone"), "left_anti")
