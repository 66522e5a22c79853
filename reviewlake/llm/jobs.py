"""Ready-to-run text jobs: each reads the tables under `root`.

Every function takes (spark, root), where `root` holds the Parquet tables
documents, benchmark, labels and pages that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import (
    decontaminate,
    html_text,
    line_quality,
    lsh_forest,
    mixing,
    passage_dedup,
    sharding,
    simhash,
    toxicity,
    window_dedup,
)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def line_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of each document and whether its lines pass the rules."""
    return line_quality.clean_lines(_read(spark, root, "documents"), with_text=False)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 200-byte passages that occur twice."""
    return passage_dedup.remove_repeated_passages(spark, _read(spark, root, "documents"), with_text=False)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(spark, _read(spark, root, "documents"))


def shingle_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of documents that share four fifths of their word pairs, and the one kept."""
    return lsh_forest.near_duplicate_groups(spark, _read(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontaminate.contamination_report(spark, _read(spark, root, "documents"), _read(spark, root, "benchmark"))


def repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 13-word windows of earlier ones."""
    return window_dedup.remove_repeated_windows(spark, _read(spark, root, "documents"), with_text=False)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The reading order of a mix as large as the corpus, in which all sources have
    nearly the same weight (99.99 % of the largest possible entropy)."""
    mixed = mixing.mix_sources(_read(spark, root, "documents").select("doc_id", "source", "text"), entropy=0.9999)
    return mixed.select("doc_id", "source", "_mix.*")


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document in 40 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(_read(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learnt from the labelled ones."""
    return toxicity.score_documents(spark, _read(spark, root, "documents"), _read(spark, root, "labels"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of each web page."""
    return html_text.extract_main_text(_read(spark, root, "pages"))
