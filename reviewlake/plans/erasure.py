"""Erase customers from everything that is stored or could be loaded again."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.checks import int_text_value
from reviewlake.functions.text import fold, strip
from reviewlake.operators import validate
from reviewlake.schemas import LANDING_TABLES
from reviewlake.session import scratch_path
from reviewlake.sources import feeds, trim
from reviewlake.sources.store import Tables, write_table

DELIVERY = ["file", "received_at"]
FILE = "substring(file, instr(file, '\\n') + 1)"


def _with_hash(landing: DataFrame) -> DataFrame:
    """Deliveries whose file name also carries a hash of the text, since two different
    texts may arrive under one name at one time."""
    return landing.withColumn("file", F.concat_ws("\n", F.xxhash64("body"), "file"))


def _record_customers(feed: str, landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(file, received_at, position, customer_id) of all records in loadable files, for the
    survey also the key of their email, and the status of every file."""
    deliveries = _with_hash(feeds.deliveries(landing))
    if feed == "survey":
        split = feeds.split_survey(deliveries)
        return validate.survey_records(split).select(
            *DELIVERY, "position", int_text_value("customer_id").alias("customer_id"), fold(strip("email")).alias("_email")
        ), validate.survey_file_status(split)
    if feed == "web":
        split = feeds.split_web(deliveries)
        return validate.web_fields(validate.web_elements(split)).select(
            *DELIVERY, "position", "customer_id"), validate.doc_file_status(split, feed)
    return trim.review_customers(deliveries).select(
        *DELIVERY, "position", int_text_value(strip("customer_id")).alias("customer_id")
    ), validate.doc_file_status(feeds.split_external(deliveries), feed)


def erase_customers(spark: SparkSession, tables: Tables, landing: dict[str, DataFrame], ids: DataFrame, out: str) -> DataFrame:
    """Write customers, reviews, both staging tables and the delivered files without the
    customers in `ids` (one column of ids), and return how many rows or records each lost.

    A survey record also goes if it has the email of an erased customer, since it would
    bring them back under another id.  Other records of a file stay as they are.  Files
    that cannot be loaded are left alone and listed in table `unread_files` under `out`:
    they may still name erased customers.  A second run with the same ids removes nothing."""
    work = scratch_path(spark, "erased")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work, name))
        return spark.read.parquet(os.path.join(work, name))

    ids = stored(ids.select(F.col(ids.columns[0]).cast("bigint").alias("customer_id")).where("customer_id IS NOT NULL").distinct(), "ids")
    emails = stored(tables.customers.join(ids, "customer_id", "left_semi").select(
        fold(strip("email")).alias("_email")).where("_email != ''").distinct(), "emails")
    web = tables.raw_web_feedback
    payloads = validate.web_fields(web.withColumn("element", F.col("payload"))).select(*web.columns, "customer_id")
    counts = []
    for name, df in (("customers", tables.customers), ("reviews", tables.reviews), ("raw_web_feedback", payloads),
                     ("raw_xml_reviews", tables.raw_xml_reviews)):
        counts.append(df.join(ids, "customer_id", "left_semi").select(F.lit(name).alias("table_name")))
        kept = df.join(ids, "customer_id", "left_anti").select(*getattr(tables, name).columns)
        write_table(kept, os.path.join(out, f"{name}.parquet"))
    unread = []
    for feed, landed in landing.items():
        records, status = _record_customers(feed, landed)
        found = records.join(ids, "customer_id", "left_semi").select(*DELIVERY, "position")
        if feed == "survey":
            found = found.union(records.join(emails, "_email", "left_semi").select(*DELIVERY, "position"))
        found = stored(found.groupBy(*DELIVERY).agg(F.collect_set("position").alias("positions")), feed)
        counts.append(found.select(F.lit(LANDING_TABLES[feed]).alias("table_name"), F.explode("positions")).drop("col"))
        marked = _with_hash(landed).join(found, DELIVERY, "left").withColumn("file", F.expr(FILE))
        write_table(trim.without_records(marked, feed), os.path.join(out, f"{LANDING_TABLES[feed]}.parquet"))
        unread.append(status.where("NOT ok").withColumn("file", F.expr(FILE)))
    write_table(reduce(DataFrame.union, unread), os.path.join(out, "unread_files.parquet"))
    removed = reduce(DataFrame.union, counts).groupBy("table_name").agg(F.count(F.lit(1)).alias("removed"))
    names = ["customers", "reviews", "raw_web_feedback", "raw_xml_reviews", *(LANDING_TABLES[f] for f in landing)]
    return spark.createDataFrame([(n,) for n in names], "table_name string").join(removed, "table_name", "left").na.fill(0).orderBy("table_name")
