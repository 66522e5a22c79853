"""From raw documents to a training corpus, stage by stage.

Each stage takes (spark, docs, root) and returns the documents it keeps; its
result is written as Parquet and read again as the next stage's documents.
Toxic documents go, one document of each near-duplicate group stays,
contaminated documents go, sources are mixed, and the last stage gives every
remaining document its shard and its slot there, in the order to train in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import decontaminate, mixing, sharding, simhash, toxicity
from reviewlake.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, does not reject."""
    return toxicity.keep_clean(spark, docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each near-duplicate group, with its smallest doc_id."""
    return simhash.keep_one_of_each_group(spark, docs, shingle=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of whose words less than a twentieth repeat benchmark items."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return decontaminate.keep_uncontaminated(spark, docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document at least once; documents of small sources up to twice."""
    return mixing.mix_sources(docs, max_repeats=2.0).drop("_mix")


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its text, shard and slot, repeated ones far apart."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
