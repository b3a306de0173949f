"""Turns a table of raw documents into a sharded training corpus, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and returns a DataFrame.  ``folder`` holds further input
tables, such as the benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from roadpulse.llm.tables import saved

SHARDS = 40


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    rules = quality_rules.LENGTH_AND_REPETITION | quality_rules.FORM
    return docs.filter(quality_rules.rejected_by(docs, rules).isNull())


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Use every document at least once, and those of small sources up to twice."""
    return mixing.mixed_documents(docs)


def assign_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard number as ``shard``, in place of a column of that name."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_by_source),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written and read again by the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = saved(docs, "stage")
    return docs
