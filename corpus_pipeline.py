"""From raw documents to shards for training, in five stages.

Each stage is written as Parquet and read again by the next, so a run can be resumed from the
last stage that was written, and no stage computes an earlier one twice.

Every stage takes null values in any column, and an empty table gives an empty one.  Rows that
repeat a document are kept or dropped together by the first stage; the second leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.llm import decontaminate, mixing, near_duplicates, perplexity, sharding
from burrow.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules; those without text don't."""
    kept = perplexity.judge_quality(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    first = near_duplicates.near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to the target weights of source, language and form of text."""
    return mixing.mix_sources(docs).select(docs.columns)


def shard_assignment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document, with its text, its size, its shard and its place there.

    A column of ``docs`` named like one of the new ones is replaced.
    """
    placed = sharding.assign_shards(docs).drop("text_crc32")
    return docs.drop(*(c for c in placed.columns if c != "doc_id")).join(placed, "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", shard_assignment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's table."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
