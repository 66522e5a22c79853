"""Imports that add to a store what has been delivered since the last run, and
second chances for records that came before their customer.

Both append to the tables of `sources.runs`: rows already stored are neither
changed nor written again, and a run that stops half-way leaves nothing behind that
a reader would see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reviewlake.plans import importer
from reviewlake.schemas import REJECTS, STATS
from reviewlake.session import checkpoint_root, scratch_path
from reviewlake.sources import runs
from reviewlake.sources.store import Tables

COUNTERS = STATS.names[1:]
MONTHLY_STATS = StructType([StructField("month", StringType()), *STATS.fields])
DELIVERIES = StructType([REJECTS["source"], REJECTS["file"], REJECTS["received_at"], StructField("body_hash", LongType())])
SETTLED = StructType([REJECTS[c] for c in ("source", "file", "received_at", "position")])
RETRY_STATS = StructType([STATS["source"], *(StructField(c, LongType()) for c in (
    "retried", "reviews_inserted", "skipped_duplicate", "still_unknown"))])


def _new_deliveries(spark: SparkSession, landing: DataFrame, feed: str, folder: str) -> DataFrame:
    """Deliveries of a feed that no finished run has loaded."""
    loaded = runs.run_rows(spark, folder, "deliveries", DELIVERIES).where(F.col("source") == feed).drop("source")
    return landing.withColumn("body_hash", F.xxhash64("body")).join(
        loaded, ["file", "received_at", "body_hash"], "left_anti").select("file", "received_at", "body")


def import_new_deliveries(spark: SparkSession, base: Tables, landing: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load what was delivered since the last run, month by month, and return the
    counters of every month and feed so far.

    The deliveries of one UTC month are loaded survey first, then web, then
    external, against the store as the months before left it.  The import decides
    by load position, so however many months wait, one pass over their records
    gives what a run for each would.  `folder` receives the added customers,
    reviews and staging rows, the rejects with their reasons, the counters and the
    list of loaded deliveries; without new deliveries nothing is written.  A
    delivery of an earlier month that arrives late is loaded by the next run,
    against the store as it then is, and counted in its own month."""
    checkpoint_root(spark)
    waiting = {feed: _new_deliveries(spark, df, feed, folder) for feed, df in landing.items()}
    if not all(df.isEmpty() for df in waiting.values()):
        work = scratch_path(spark, "new-deliveries")
        importer.import_feeds(spark, runs.grown_store(spark, base, folder), waiting, work, order="month", write="delta")
        added = {name: spark.read.parquet(os.path.join(work, f"new_{name}.parquet")) for name in runs.GROWING}
        loaded = [df.select(F.lit(feed).alias("source"), "file", "received_at", F.xxhash64("body").alias("body_hash"))
                  for feed, df in waiting.items()]
        deliveries = loaded[0]
        for more in loaded[1:]:
            deliveries = deliveries.union(more)
        runs.append_run(spark, folder, {
            **added, "rejects": spark.read.parquet(os.path.join(work, "rejects.parquet")),
            "stats": spark.read.parquet(os.path.join(work, "stats.parquet")), "deliveries": deliveries.distinct()})
    return (runs.run_rows(spark, folder, "stats", MONTHLY_STATS).groupBy("month", "source")
            .agg(*[F.sum(c).alias(c) for c in COUNTERS]).orderBy("month", "source"))


def retry_unknown_customers(spark: SparkSession, base: Tables, rejects: DataFrame, waiting: DataFrame,
                            folder: str) -> DataFrame:
    """Load web and external records that were rejected only because nobody had yet
    introduced their customer, now that later deliveries may have.

    `waiting` holds these records as the import keeps them (`ImportResult.waiting`),
    `rejects` all rejects.  Records are taken in their original order; one whose
    customer exists by now is inserted or, if a stored or earlier inserted review
    has its key, skipped.  `folder` receives the added reviews and staging rows,
    and the rejects that remain, which replace those of an earlier retry.  Returns
    one row of counters for each of the two feeds; a second retry inserts nothing."""
    checkpoint_root(spark)
    key = SETTLED.names
    settled = runs.run_rows(spark, folder, "settled", SETTLED)
    tables = runs.grown_store(spark, base, folder)
    waiting = waiting.withColumnRenamed("feed", "source").join(settled, key, "left_anti").checkpoint()
    found = waiting.join(tables.customers.select("customer_id"), "customer_id", "left_semi").checkpoint()
    inserted = importer.first_inserts(found.withColumnRenamed("source", "feed"), tables.reviews)
    numbered = importer.number_for_store(inserted, tables).checkpoint()
    counts = [waiting.groupBy("source").agg(F.count("*").alias("retried")),
              numbered.groupBy(F.col("feed").alias("source")).agg(F.count("*").alias("reviews_inserted")),
              found.groupBy("source").agg(F.count("*").alias("_found"))]
    stats = spark.createDataFrame([("external",), ("web",)], "source string")
    for part in counts:
        stats = stats.join(part, "source", "left")
    stats = stats.na.fill(0).select(
        "source", "retried", "reviews_inserted", (F.col("_found") - F.col("reviews_inserted")).alias("skipped_duplicate"),
        (F.col("retried") - F.col("_found")).alias("still_unknown"))
    left = rejects.join(found.select(*key).union(settled), key, "left_anti").select(*REJECTS.names)
    runs.append_run(spark, folder, {**importer.new_rows(numbered), "settled": found.select(*key), "rejects": left,
                                    "stats": stats})
    return runs.run_rows(spark, folder, "stats", RETRY_STATS, last=True).orderBy("source")
