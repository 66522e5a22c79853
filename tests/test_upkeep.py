"""Runs that append, imports by month, retries, repair, the analysis tables, the full
refresh and the named database."""

from __future__ import annotations

import collections
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.operators import repair, views
from reviewlake.plans import analysis, database
from reviewlake.schemas import REVIEWS
from reviewlake.sources import runs
from reviewlake.sources.store import read_store, read_table, write_store
from tests import data, loader_model
from tests.compare import rows_of
from tests.conftest import data_root
from tests.test_import import _landing, _rows


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="upkeep-")


# ---- runs


def test_a_run_counts_as_a_whole_or_not_at_all(spark, folder):
    numbers = spark.range(3)
    broken = numbers.select(F.raise_error(F.lit("stopped for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        runs.append_run(spark, folder, {"a": numbers, "b": broken})
    assert runs.run_rows(spark, folder, "a", numbers.schema).count() == 0
    runs.append_run(spark, folder, {"a": numbers})
    runs.append_run(spark, folder, {"a": spark.range(5)})
    assert runs.run_rows(spark, folder, "a", numbers.schema).count() == 8
    assert runs.run_rows(spark, folder, "a", numbers.schema, last=True).count() == 5


# ---- imports


def _by_month(root):
    """Counters of one import per month, each on the store that the last one left."""
    customers = _rows(root, "customers", ("customer_id", "name", "email", "region"))
    reviews = _rows(root, "reviews", ("review_id", "customer_id", "product_id", "rating", "comments", "review_date", "source"))
    landing = _landing(root)
    months = sorted({d[1].strftime("%Y-%m") for rows in landing.values() for d in rows})
    counters = {}
    for month in months:
        own = {feed: [d for d in rows if d[1].strftime("%Y-%m") == month] for feed, rows in landing.items()}
        result = loader_model.run(own, customers, reviews)
        customers = customers + result["added"]
        reviews = reviews + [(None, *r) for r in result["inserted"]]
        counters.update({(month, feed): tuple(result["stats"][feed].values()) for feed, rows in own.items() if rows})
    return counters, len(customers), len(reviews)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_import_by_month_equals_one_import_per_month(spark, folder, name):
    root = os.path.join(data_root(), name)
    counters, customers, reviews = _by_month(root)
    for _ in range(2):
        got = {(r["month"], r["source"]): tuple(r)[2:] for r in jobs.incremental_import(spark, root, folder).collect()}
        assert got == counters
        store = runs.grown_store(spark, read_store(spark, root), folder)
        assert (store.customers.count(), store.reviews.count()) == (customers, reviews)
        assert store.reviews.select("review_id").distinct().count() == reviews
    assert len(runs.finished_runs(spark, folder)) == 1


def test_later_deliveries_are_added_to_earlier_runs(spark, folder):
    root = os.path.join(folder, "store")
    write_store(data.empty_store(spark), root)
    landing = data.sample_landing(spark)
    for feed, table in (("survey", "survey_files"), ("web", "web_files"), ("external", "xml_files")):
        landing[feed].write.parquet(os.path.join(root, f"{table}.parquet"))
    out = os.path.join(folder, "out")
    first = {r["source"]: r["reviews_inserted"] for r in jobs.incremental_import(spark, root, out).collect()}
    data.landing(spark, [("later.csv", data.RUN_DAY, data.SAMPLE_CSV.replace("quiet", "calm").replace("QUIET", "calm"))]
                 ).write.mode("append").parquet(os.path.join(root, "survey_files.parquet"))
    second = {r["source"]: r["reviews_inserted"] for r in jobs.incremental_import(spark, root, out).collect()}
    assert second == {**first, "survey": first["survey"] + 1}


def test_retries_recover_what_only_came_too_early(spark, sf001, folder):
    retried = {r["source"]: r for r in jobs.retry_rejected_reviews(spark, sf001, folder).collect()}
    streamed = {r["source"]: r["reviews_inserted"] for r in jobs.stream_feed_ingest(spark, sf001, folder).collect()}
    whole = {r["source"]: r["reviews_inserted"] for r in jobs.import_feeds(spark, sf001).collect()}
    for feed in ("web", "external"):
        r = retried[feed]
        assert r["retried"] == r["reviews_inserted"] + r["skipped_duplicate"] + r["still_unknown"]
        assert streamed[feed] + r["reviews_inserted"] == whole[feed]
    assert sum(r["reviews_inserted"] for r in retried.values()) > 0
    again = {r["source"]: tuple(r)[1:] for r in jobs.retry_rejected_reviews(spark, sf001, folder).collect()}
    assert again == {feed: (r["still_unknown"], 0, 0, r["still_unknown"]) for feed, r in retried.items()}


# ---- repair


def test_repair_keeps_blank_comments_and_removes_repeats(spark):
    """The customers and comments are made up for the test."""
    rows = [(1, 5, 9, 7, " Loud ", None, None), (2, 5, 4, 0, "loud", None, None), (3, 5, None, None, "LOUD", None, "web"),
            (4, 5, 4, 3, None, None, "web"), (5, 5, 4, 3, None, None, "web"), (6, 5, 4, 3, " \t", None, "web"),
            (7, 5, 4, 3, "", None, "web"), (8, 6, 4, 3, "loud", None, None), (9, 5, 4, 1, "Loúd", None, "Web")]
    store = data.empty_store(spark)
    customers = spark.createDataFrame([(5, "Ann", "a@mail.test", None)], store.customers.schema)
    flagged = {r["review_id"]: (r["product_id"], r["rating"], r["reason"]) for r in repair.flag_reviews(
        spark.createDataFrame(rows, REVIEWS), customers, store.products).collect()}
    assert flagged[1] == (None, 5, None) and flagged[3] == (None, None, None)
    assert {i: f[2] for i, f in flagged.items() if f[2]} == {
        2: repair.REPEATED, 8: repair.UNKNOWN_CUSTOMER, 9: repair.REPEATED}


# ---- analysis and refresh


def test_analysis_tables_are_those_of_the_last_run(spark, sf001, folder):
    store = read_store(spark, sf001)
    sizes = {r[0]: r[1] for r in analysis.run_analysis(spark, store, folder).collect()}
    assert len(sizes) == 18 and sizes["analysis_full_view"] == jobs.analysis_full_view(spark, sf001).count()
    fewer = store.with_(reviews=store.reviews.where("rating = 5"))
    again = {r[0]: r[1] for r in analysis.run_analysis(spark, fewer, folder).collect()}
    assert again["monthly_trend"] <= sizes["monthly_trend"] and again["review_sentiment"] < sizes["review_sentiment"]
    expected = jobs.reports.category_satisfaction(fewer.reviews, fewer.products)
    got = runs.run_rows(spark, folder, "category_satisfaction", expected.schema, last=True)
    assert sorted(rows_of(got), key=str) == sorted(rows_of(expected), key=str)


# ---- database


def test_database_keeps_its_rows_and_follows_new_ones(spark, sf001, folder):
    name, seeds = f"reviews_{uuid.uuid4().hex[:8]}", [(1, "Shop", "Services", "0.00"), (77_000, "Fair", "Services", "1.50")]
    store = read_store(spark, sf001)
    location = os.path.join(folder, "database")
    first = database.create_database(spark, name, location, store, seeds).collect()
    assert {r["name"]: r["row_count"] for r in first}["products"] == store.products.count() + 1
    # Without a metastore a later session starts with an empty catalog, in which the location has no name.
    name = f"{name}_later"
    assert database.create_database(spark, name, location, data.empty_store(spark), seeds).collect() == first
    spark.sql(f"INSERT INTO {name}.reviews SELECT 900001, customer_id, 77000, 1, 'late', DATE '2024-05-06', 'web' "
              f"FROM {name}.customers LIMIT 1")
    c, p, r = (spark.table(f"{name}.{t}") for t in ("customers", "products", "reviews"))
    for view, expected in (("v_full_feedback", views.full_feedback_view(r, c, p)),
                           ("v_top_rated_products", views.top_rated_products_view(r, p)),
                           ("v_flagged_reviews", views.flagged_reviews_view(r, c)),
                           ("v_analysis_full", views.analysis_full_view(r, c, p))):
        got = spark.table(f"{name}.{view}")
        assert got.columns == expected.columns
        assert sorted(rows_of(got), key=str) == sorted(rows_of(expected), key=str)


def test_stored_reviews_are_found_by_customer_without_a_shuffle(spark, sf001, folder):
    name = f"reviews_{uuid.uuid4().hex[:8]}"
    database.create_database(spark, name, os.path.join(folder, "database"), read_store(spark, sf001), [])
    reviews = spark.table(f"{name}.reviews")

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert "SelectedBucketsCount: 1 out of 64" in plan(reviews.where("customer_id = 12"))
        load = read_table(spark, sf001, "raw_xml_reviews").select("customer_id")
        assert plan(reviews.join(load, "customer_id", "left_semi")).count("Exchange") == 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
