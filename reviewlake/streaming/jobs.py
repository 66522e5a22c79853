"""Streaming jobs over the review store.

Each job reads its input with `spark.readStream` (Parquet files arriving in
a folder), keeps progress in a checkpoint location, and writes results so
that a restart resumes where it stopped:

* `stream_monthly_trend` keeps per-month sums in Spark's state store and
  writes the full trend after every micro-batch.
* `stream_flagged_reviews` joins each batch with the static customers table
  and appends to a Parquet sink, whose commit log makes the output
  exactly-once.
* `stream_product_ratings_merge` merges each batch's per-product sums into a
  versioned product table; a batch id that already has a committed version
  is skipped, so a replayed batch is not counted twice.
* `stream_feed_ingest` applies the import's rules to each batch of arriving
  deliveries against the store as the previous batches left it, and writes
  only the rows that the batch adds.

`run_until_caught_up` drives a query with an available-now trigger, which
processes everything present and stops; a scheduler runs it again later.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewlake.functions.ratings import count_when, mean_2dp
from reviewlake.plans import importer
from reviewlake.schemas import LANDING, REVIEWS, STATS
from reviewlake.sources.store import Tables, read_store

MONTHLY_COLUMNS = ["month", "review_count", "avg_rating", "positive_reviews", "negative_reviews"]
FLAGGED_COLUMNS = ["review_id", "customer_name", "email", "rating", "comments", "source", "review_date"]
PRODUCT_COLUMNS = ["product_id", "total_reviews", "rated_reviews", "rating_sum", "avg_rating",
                   "positive_reviews", "negative_reviews"]
COMMIT_MARKER = "_SUCCESS"


def table_source(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """Folder to watch, and file name to keep to, for a stored table: its own
    folder, or the store's folder where the table is a single file."""
    name = f"{table}.parquet"
    _, path, fs = _fs(spark, os.path.join(root, name))
    return (path.toString(), None) if fs.getFileStatus(path).isDirectory() else (root, name)


def read_review_stream(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Reviews arriving as Parquet files in `folder`."""
    reader = spark.readStream.schema(REVIEWS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).select(*[F.col(f.name).cast(f.dataType) for f in REVIEWS.fields])


def read_landing_stream(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Feed deliveries (file, received_at, body) arriving as Parquet files."""
    reader = spark.readStream.schema(LANDING)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all input available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> folder of each committed version `v=<id>.<attempt>` under `root`."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return {}
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
            out.setdefault(int(name[2:].split(".")[0]), status.getPath().toString())
    return dict(sorted(out.items()))


def _new_version_path(root: str, batch_id: int) -> str:
    """A fresh folder for one attempt at a batch; attempts never overwrite."""
    return os.path.join(root, f"v={batch_id:012d}.{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = _committed_versions(spark, root)
    return versions[max(versions)] if versions else None


def _previous_version(versions: dict[int, str], batch_id: int) -> str | None:
    earlier = [v for v in versions if v < batch_id]
    return versions[max(earlier)] if earlier else None


def _mark_committed(spark: SparkSession, folder: str) -> None:
    jvm, path, _ = _fs(spark, folder)
    marker = jvm.org.apache.hadoop.fs.Path(path, COMMIT_MARKER)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


# --------------------------------------------------------------------------
# monthly trend


def monthly_sums(reviews: DataFrame) -> DataFrame:
    """Per month: additive sums from which the trend is computed."""
    r = F.col("rating")
    return (reviews.where(F.col("review_date").isNotNull())
            .groupBy(F.date_format("review_date", "yyyy-MM").alias("month"))
            .agg(F.count("review_id").alias("review_count"), F.sum(r).cast("bigint").alias("_s"),
                 F.count(r).alias("_m"), count_when(r >= 4).alias("positive_reviews"),
                 count_when(r <= 2).alias("negative_reviews")))


def trend_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select("month", "review_count", mean_2dp("_s", "_m").alias("avg_rating"),
                       "positive_reviews", "negative_reviews")


def stream_monthly_trend(spark: SparkSession, reviews: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Keep the monthly trend current as reviews stream in.

    Sums live in the state store with no watermark, so a review dated long
    ago still lands in its own month.  After each micro-batch the complete
    trend is written as a new version `v=<batch id>` under `out`; a replayed
    batch whose version is already committed is skipped.  Returns the latest
    trend."""

    def write(df: DataFrame, batch_id: int) -> None:
        if batch_id in _committed_versions(spark, out):
            return
        target = _new_version_path(out, batch_id)
        trend_from_sums(df).write.parquet(target)
        _mark_committed(spark, target)

    writer = (monthly_sums(reviews).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)
    latest = latest_version(spark, out)
    if latest is None:
        return spark.createDataFrame([], "month string, review_count bigint, avg_rating double, "
                                         "positive_reviews bigint, negative_reviews bigint")
    return spark.read.parquet(latest).select(*MONTHLY_COLUMNS).orderBy("month")


# --------------------------------------------------------------------------
# flagged reviews


def flagged_rows(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Low-rated reviews (2 or lower) of existing customers with contact details."""
    c = customers.select("customer_id", F.col("name").alias("customer_name"), "email")
    return reviews.where(F.col("rating") <= 2).join(c, "customer_id", "inner").select(*FLAGGED_COLUMNS)


def stream_flagged_reviews(spark: SparkSession, reviews: DataFrame, customers: DataFrame, checkpoint: str,
                           out: str) -> DataFrame:
    """Append each arriving flagged review to a Parquet sink, exactly once.

    `customers` is a static table joined to every micro-batch."""
    writer = (flagged_rows(reviews, customers).writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)
    return spark.read.parquet(out).select(*FLAGGED_COLUMNS)


# --------------------------------------------------------------------------
# per-product merge


def product_sums(reviews: DataFrame) -> DataFrame:
    r = F.col("rating")
    return (reviews.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("total_reviews"), F.count(r).alias("rated_reviews"),
                 F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias("rating_sum"),
                 count_when(r >= 4).alias("positive_reviews"), count_when(r <= 2).alias("negative_reviews")))


def merge_product_sums(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert batch sums into the product table: add to existing products,
    insert new ones."""
    sums = ["total_reviews", "rated_reviews", "rating_sum", "positive_reviews", "negative_reviews"]
    if current is None:
        merged = batch
    else:
        a = current.select("product_id", *sums)
        b = batch.select("product_id", *[F.col(s).alias(f"_b_{s}") for s in sums])
        merged = a.join(b, "product_id", "full_outer").select(
            "product_id", *[(F.coalesce(F.col(s), F.lit(0)) + F.coalesce(F.col(f"_b_{s}"), F.lit(0)))
                            .cast("bigint").alias(s) for s in sums])
    return merged.select("product_id", "total_reviews", "rated_reviews", "rating_sum",
                         mean_2dp("rating_sum", "rated_reviews").alias("avg_rating"),
                         "positive_reviews", "negative_reviews")


def stream_product_ratings_merge(spark: SparkSession, reviews: DataFrame, checkpoint: str,
                                 table: str) -> DataFrame:
    """Merge every micro-batch into the product rating table under `table`.

    Versions are folders `v=<batch id>` with a commit marker; a batch whose
    version is already committed (a replay after a restart) is skipped."""

    def merge(df: DataFrame, batch_id: int) -> None:
        done = _committed_versions(spark, table)
        if batch_id in done:
            return
        prev = _previous_version(done, batch_id)
        current = spark.read.parquet(prev) if prev else None
        target = _new_version_path(table, batch_id)
        merge_product_sums(current, product_sums(df)).write.parquet(target)
        _mark_committed(spark, target)

    writer = reviews.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    latest = latest_version(spark, table)
    if latest is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'double' if c == 'avg_rating' else 'bigint'}" for c in PRODUCT_COLUMNS))
    return spark.read.parquet(latest).select(*PRODUCT_COLUMNS).orderBy("product_id")


# --------------------------------------------------------------------------
# continuous feed ingest


def ingested_store(spark: SparkSession, initial_store: str, store: str) -> Tables:
    """The initial store's tables with the rows of all committed batches."""
    tables, versions = read_store(spark, initial_store), _committed_versions(spark, store).values()
    if not versions:
        return tables
    grown = {}
    for name in ("customers", "reviews", "raw_web_feedback", "raw_xml_reviews"):
        new = spark.read.parquet(*[os.path.join(v, f"new_{name}.parquet") for v in versions])
        grown[name] = getattr(tables, name).unionByName(new)
    return tables.with_(**grown)


def ingested_rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Rows that all committed batches wrote to one of the import's side tables."""
    return spark.read.parquet(*[os.path.join(v, f"{table}.parquet") for v in _committed_versions(spark, store).values()])


def stream_feed_ingest(spark: SparkSession, landing: dict[str, DataFrame], initial_store: str, checkpoint: str,
                       store: str) -> DataFrame:
    """Ingest arriving deliveries of all feeds with the import's rules.

    `landing` maps feed name to a streaming frame of deliveries.  Each
    micro-batch is imported, in received_at order across feeds, against the
    initial store and the rows that earlier batches added.  It writes only its
    own new rows, as `new_<table>` under `v=<batch id>` in `store`.  A delivery
    already seen in an earlier batch is ignored, and a replayed batch whose
    version is committed is skipped.  Returns the per-feed counters summed over
    all committed batches."""
    tagged = None
    for feed, df in landing.items():
        part = df.select(F.lit(feed).alias("_feed"), "file", "received_at", "body")
        tagged = part if tagged is None else tagged.unionByName(part)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        done = _committed_versions(spark, store)
        if batch_id in done:
            return
        tables = ingested_store(spark, initial_store, store)
        batch = batch.dropDuplicates(["_feed", "file", "received_at", "body"])
        if done:
            seen = spark.read.parquet(*[os.path.join(v, "deliveries.parquet") for v in done.values()])
            batch = batch.join(seen, ["_feed", "file", "received_at"], "left_anti")
        feeds_in = {f: batch.where(F.col("_feed") == f).drop("_feed") for f in landing}
        target = _new_version_path(store, batch_id)
        importer.import_feeds(spark, tables, feeds_in, target, order="time", write="delta")
        keys = batch.select("_feed", "file", "received_at").distinct()
        keys.write.parquet(os.path.join(target, "deliveries.parquet"))
        _mark_committed(spark, target)

    writer = tagged.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    versions = _committed_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], STATS)
    stats = spark.read.parquet(*[os.path.join(p, "stats.parquet") for p in versions.values()])
    sums = ["total", "customers_inserted", "reviews_inserted", "skipped_validation", "skipped_duplicate"]
    return stats.groupBy("source").agg(*[F.sum(s).cast("bigint").alias(s) for s in sums]).orderBy("source")
