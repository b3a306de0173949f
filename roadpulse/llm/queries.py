"""The text jobs over a folder of tables: each function takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (context_mixing, decontamination, license_scan, line_runs, mixing, near_duplicates, quality_rules,
                           repeated_passages, sharding, subword_counts)

#: Shards of the corpus; each takes the same share.
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every known license notice in ``documents``, with its place in the text."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document by rendezvous hashing, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = sharding.assign_shards(
        _table(spark, folder, "documents"), "doc_id", [1.0] * SHARDS,
        {"size": F.octet_length(text).cast("long") + 16, "text_crc32": F.crc32(F.encode(text, "UTF-8"))})
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten-word passages of ``benchmark`` items, and of how many."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of a document in a mix that repeats small sources up to twice, in mixing order by ``position``."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-word tokens of every document by the byte-level tokenizer in the folder ``TOKENIZER_DIR``."""
    return subword_counts.count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the documents, by a hash of the id, is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = context_mixing.score_texts(docs.withColumn("learn", ~held_out), "learn")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of line runs of 50 words or more."""
    return line_runs.delete_repeated_runs(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group ``documents`` by a Jaccard similarity of 0.8 over 4-word shingles; one of each group is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go because an earlier one has the passage, and a digest of those that stay."""
    found = repeated_passages.delete_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
