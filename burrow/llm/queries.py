"""The text-preparation operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.llm import (decontaminate, language_id, mixing, near_duplicates, perplexity,
                        phrases, secret_labels, secret_scan, set_join, sharding, web_archive)
from burrow.session import checkpoint_root


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to evened-out weights of source, language and form of text."""
    return (mixing.mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "source", "lang", "topic", "tokens", "probability"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page archived as a WARC record and read back."""
    return web_archive.archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with its measures."""
    return perplexity.judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("lang")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = language_id.held_out(F.col("doc_id"))
    found = language_id.identify_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontaminate.find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                    spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents, judged by a forest trained on findings that rules have labelled."""
    checkpoint_root(spark)
    # the few candidates are kept, so that counting, training and judging don't search the texts again
    found = secret_scan.candidates(spark.read.parquet(f"{data_dir}/documents.parquet")).checkpoint()
    return secret_scan.judge(found, secret_labels.labelled_findings(found))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return set_join.linked_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
