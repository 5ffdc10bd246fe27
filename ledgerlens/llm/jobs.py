"""Ready-to-run corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents``, ``benchmark``, ``labels``, ``conversations`` and ``embeddings`` as
``{name}.parquet``. A job runs its operator over the whole table with production settings and
returns one row per document (or piece), with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import (contamination, exact_dedup, jaccard_join, line_dedup, lm_scoring, packing, quality,
                            substring_dedup, toxicity, vector_codes, whole_packing)
from ledgerlens.llm.labelled import held_out

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that every process finds under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its class of documents linked by similar word n-grams, and its number of links."""
    return jaccard_join.link_similar(read(spark, sf_dir, "documents"))


def _predictions(scores: DataFrame, least: float) -> DataFrame:
    """Scores with their fold and the class they predict."""
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, learnt from labels outside the held-out fold."""
    docs = read(spark, sf_dir, "documents")
    model = toxicity.learn_toxicity(docs, read(spark, sf_dir, "labels"))
    return _predictions(toxicity.score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how likely it is good text, learnt from trusted and unlabelled texts."""
    docs = read(spark, sf_dir, "documents")
    model = quality.learn_quality(docs, read(spark, sf_dir, "labels"))
    return _predictions(quality.score_quality(docs, model), quality.KEEP_SCORE)


def distinct_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many lines it has before and after near-repeated lines go, and a digest of the rest."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    kept = line_dedup.remove_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", F.when(F.col("text") == "", 0).otherwise(
        F.size(F.split("text", "\n"))).alias("n_kept"), F.sha2("text", 256).alias("kept_sha256"))


def trusted_text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how much more it reads like trusted texts than like the corpus at large."""
    docs = read(spark, sf_dir, "documents")
    good = read(spark, sf_dir, "labels").where((F.col("quality") == 1) & ~held_out()).select("doc_id").distinct()
    return lm_scoring.score_by_difference(docs, docs.join(good.hint("merge"), "doc_id", "left_semi"),
                                          tokenizer_path())


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    found = contamination.find_contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: which copy of its text stays, and how many copies there are."""
    return exact_dedup.mark_duplicates(read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence, and a checksum of its token ids."""
    packed = packing.pack_documents(read(spark, sf_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words stood in earlier passages, and a digest of the words kept."""
    kept = substring_dedup.remove_repeated_passages(read(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whole_document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence in which documents stay whole where they fit."""
    packed = whole_packing.pack_whole_documents(read(spark, sf_dir, "documents"), tokenizer_path(BYTE_TOKENIZER_FILE))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector: its code, the code's error alone and over its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read(spark, sf_dir, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
