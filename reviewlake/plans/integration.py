"""The SQL-style integration: bulk survey load, customer upsert, appends
from staging, then cleaning; and the all-sources procedure."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import cleaning, integrate
from reviewlake.sources.store import Tables, write_table


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def integration_script(spark: SparkSession, tables: Tables, survey_split: DataFrame, run_date: str,
                       out: str) -> tuple[Tables, DataFrame]:
    """Bulk-load the survey, upsert customers, append survey, first web and
    staged external reviews, then fill regions, clamp ratings and trim
    comments.  Each step sees the previous step's tables; intermediate
    tables are written under `out` to cut lineage.  Returns the final
    tables and their sizes (customers, reviews)."""
    bulk = _write_and_read(spark, integrate.bulk_load_survey(survey_split), os.path.join(out, "bulk_survey"))
    customers = _write_and_read(spark, integrate.upsert_customers(spark, tables.customers, bulk),
                                os.path.join(out, "step_customers"))
    reviews = _write_and_read(spark, integrate.append_survey_reviews(tables.reviews, bulk),
                              os.path.join(out, "step1_reviews"))
    reviews = _write_and_read(spark, integrate.append_first_web_reviews(reviews, tables.raw_web_feedback,
                                                                         run_date),
                              os.path.join(out, "step2_reviews"))
    reviews = integrate.append_staged_xml(reviews, tables.raw_xml_reviews, run_date)
    customers = _write_and_read(spark, cleaning.fill_unknown_region(customers), os.path.join(out, "customers"))
    reviews = _write_and_read(spark, cleaning.trim_comments(cleaning.clamp_ratings(reviews)),
                              os.path.join(out, "reviews"))
    sizes = customers.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("customers").alias("table_name"), "row_count").unionByName(
        reviews.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("reviews").alias("table_name"),
                                                                  "row_count"))
    return tables.with_(customers=customers, reviews=reviews), sizes


def integrate_staged_sources(spark: SparkSession, tables: Tables, survey_split: DataFrame, run_date: str,
                             out: str) -> tuple[Tables, DataFrame]:
    """Run the all-sources procedure and write customers and reviews under `out`."""
    bulk = _write_and_read(spark, integrate.bulk_load_survey(survey_split), os.path.join(out, "bulk_survey"))
    new, status = integrate.integrate_staged_sources(spark, tables, bulk, run_date)
    customers = _write_and_read(spark, new.customers, os.path.join(out, "customers"))
    reviews = _write_and_read(spark, new.reviews, os.path.join(out, "reviews"))
    return new.with_(customers=customers, reviews=reviews), status
