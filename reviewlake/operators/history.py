"""What each customer was called, how they were reached and where they lived, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.checks import int_text_value
from reviewlake.functions.text import fold, strip

DETAILS = ("name", "email", "region")


def customer_history(records: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, version, name, email, region, valid_from, valid_to): one row for
    every change of a customer's details.

    `records` are valid survey records.  The stored row comes first, with no start; then
    the customer's records follow by time of delivery, of several at one time only the
    last by file and position.  A record is a new version if its stripped details differ
    from the ones before, ignoring case and accents; a blank region is a missing one.
    A version holds until the next one starts, the latest has no end."""
    details = [F.when(strip(c) != "", strip(c)).alias(c) if c == "region" else strip(c).alias(c) for c in DETAILS]
    sent = records.select(int_text_value("customer_id").alias("customer_id"), "received_at",
                          F.struct("file", "position", *details).alias("_r")).groupBy("customer_id", "received_at").agg(
        F.max("_r").alias("_r")).select("customer_id", "received_at", *[f"_r.{c}" for c in DETAILS])
    stored = customers.select("customer_id", F.lit(None).cast("timestamp").alias("received_at"), *details)
    in_time = Window.partitionBy("customer_id").orderBy(F.col("received_at").asc_nulls_first())
    key = F.struct(*[fold(c).alias(c) for c in DETAILS])
    # Unchanged records equal the version before them, so comparing neighbours is enough.
    versions = stored.union(sent).withColumn("_key", key).withColumn("_before", F.lag("_key").over(in_time)).where(
        ~F.col("_key").eqNullSafe(F.col("_before")))
    return versions.select("customer_id", F.row_number().over(in_time).alias("version"), *DETAILS,
                           F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to"))
