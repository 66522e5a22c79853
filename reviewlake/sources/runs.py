"""Tables that grow by one run after another, under one folder.

Every table is Parquet partitioned by `run`.  A run appends its rows to as many
tables as it needs and then one row to the table `runs`; readers keep to the runs
listed there.  So a run counts as a whole or not at all, one that stopped half-way
is simply repeated, and no stored file is written again.  Runs of one folder must
not overlap.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reviewlake.sources.store import Tables, path_exists

GROWING = ("customers", "reviews", "raw_web_feedback", "raw_xml_reviews")


def finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """Ids of the finished runs, oldest first (one short row per run)."""
    path = os.path.join(folder, "runs")
    if not path_exists(spark, path):
        return []
    return sorted(r[0] for r in spark.read.schema("id string").parquet(path).collect())


def append_run(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Append the rows of one run to its tables, then mark the run as finished."""
    run = f"{len(finished_runs(spark, folder)) + 1:08d}-{uuid.uuid4().hex[:8]}"
    for name, rows in tables.items():
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(os.path.join(folder, name))
    spark.createDataFrame([(run,)], "id string").coalesce(1).write.mode("append").parquet(os.path.join(folder, "runs"))
    return run


def run_rows(spark: SparkSession, folder: str, table: str, schema: StructType, last: bool = False) -> DataFrame:
    """Rows that finished runs appended to a table, or with `last` those of the
    last run alone, which replace all earlier ones."""
    runs, path = finished_runs(spark, folder), os.path.join(folder, table)
    if not runs or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields]).add("run", StringType())).parquet(path)
    return stored.where(F.col("run").isin(runs[-1:] if last else runs)).select(*schema.names)


def grown_store(spark: SparkSession, base: Tables, folder: str) -> Tables:
    """The base tables together with the rows that runs have added."""
    if not finished_runs(spark, folder):
        return base
    return base.with_(**{name: getattr(base, name).unionByName(run_rows(spark, folder, name, getattr(base, name).schema))
                         for name in GROWING})
