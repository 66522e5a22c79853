"""The Spark feed import against a record-by-record Python model, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import collections
import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from reviewlake import jobs
from reviewlake.plans import importer
from reviewlake.schemas import REVIEWS
from reviewlake.sources import feeds, store
from reviewlake.sources.store import read_landing, read_store
from tests import data, loader_model
from tests.conftest import data_root


def _rows(root, table, cols):
    t = pq.read_table(os.path.join(root, f"{table}.parquet"), columns=list(cols)).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


def _naive(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return ts


def _landing(root):
    out = {}
    for feed, table in (("survey", "survey_files"), ("web", "web_files"), ("external", "xml_files")):
        out[feed] = [(f, _naive(t), b) for f, t, b in _rows(root, table, ("file", "received_at", "body"))]
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark):
    root = os.path.join(data_root(), request.param)
    model = loader_model.run(
        _landing(root),
        _rows(root, "customers", ("customer_id", "name", "email", "region")),
        _rows(root, "reviews", ("review_id", "customer_id", "product_id", "rating", "comments", "review_date",
                                "source")))
    out = tempfile.mkdtemp(prefix="import-test-")
    landing = {f: read_landing(spark, root, t) for f, t in
               (("survey", "survey_files"), ("web", "web_files"), ("external", "xml_files"))}
    result = importer.import_feeds(spark, read_store(spark, root), landing, os.path.join(out, "run"))
    return root, model, result


def test_counters_match_model(both):
    _, model, result = both
    got = {r["source"]: {k: r[k] for k in ("total", "customers_inserted", "reviews_inserted",
                                           "skipped_validation", "skipped_duplicate")}
           for r in result.stats.collect()}
    assert got == model["stats"]
    for s in got.values():
        assert s["total"] == s["reviews_inserted"] + s["skipped_validation"] + s["skipped_duplicate"]


def test_added_customers_match_model(both):
    root, model, result = both
    stored = {r[0] for r in _rows(root, "customers", ("customer_id",))}
    got = sorted(tuple(r) for r in result.tables.customers.collect() if r[0] not in stored)
    assert got == sorted(model["added"])


def test_inserted_reviews_match_model(both):
    root, model, result = both
    stored_max = max(r[0] for r in _rows(root, "reviews", ("review_id",)))
    new = [r for r in result.tables.reviews.collect() if r["review_id"] > stored_max]
    got = collections.Counter((r["customer_id"], r["product_id"], r["rating"], r["comments"], r["review_date"],
                               r["source"]) for r in new)
    assert got == collections.Counter(model["inserted"])
    ids = sorted(r["review_id"] for r in new)
    assert ids == list(range(stored_max + 1, stored_max + 1 + len(new)))


def test_rejects_match_model(both):
    _, model, result = both
    got = collections.Counter((r["source"], r["file"], r["received_at"], r["position"], r["level"])
                              for r in result.rejects.collect())
    assert got == collections.Counter(model["rejects"])
    for r in result.rejects.collect():
        assert len(r["errors"]) > 0
        key = (r["source"], r["file"], r["received_at"], r["position"])
        if r["source"] in ("survey", "external") and key in model["errors"]:
            assert list(r["errors"]) == model["errors"][key]
        elif key in model["errors"]:
            kinds = [e.split(" '")[0] if not e.startswith("missing") else e for e in r["errors"]]
            assert kinds == model["errors"][key]


def test_staging_rows(both):
    _, model, result = both
    assert result.staged_web.count() == model["stats"]["web"]["reviews_inserted"]
    assert result.staged_external.count() == model["stats"]["external"]["reviews_inserted"]


def test_rerun_inserts_nothing(spark, both):
    root, _, result = both
    landing = {f: read_landing(spark, root, t) for f, t in
               (("survey", "survey_files"), ("web", "web_files"), ("external", "xml_files"))}
    again = importer.import_feeds(spark, result.tables, landing, os.path.join(result.out, "..", "again"))
    for r in again.stats.collect():
        assert r["reviews_inserted"] == 0 and r["customers_inserted"] == 0


def test_a_later_call_loads_what_arrived_since(spark):
    """The customers and comments are made up for the test."""
    root = tempfile.mkdtemp(prefix="two-calls-")
    store.write_store(data.empty_store(spark), root)
    landing = data.sample_landing(spark)
    for feed, table in (("survey", "survey_files"), ("web", "web_files"), ("external", "xml_files")):
        landing[feed].write.parquet(os.path.join(root, f"{table}.parquet"))
    before = {r["source"]: r["total"] for r in jobs.import_feeds(spark, root).collect()}
    more = data.SAMPLE_CSV.replace("Bright", "Warm").replace("bright", "warm")
    data.landing(spark, [("later.csv", data.RUN_DAY, more)]).write.mode("append").parquet(
        os.path.join(root, "survey_files.parquet"))
    after = {r["source"]: r["total"] for r in jobs.import_feeds(spark, root).collect()}
    assert (before["survey"], after["survey"]) == (4, 8)


def test_rejects_by_reason_counts_every_reason(both):
    from reviewlake.operators import audits
    _, model, result = both
    got = {(r["source"], r["reason"]): r["records"] for r in audits.rejects_by_reason(result.rejects).collect()
           if r["level"] == "WARNING"}
    total = sum(len(v) for v in model["errors"].values())
    assert sum(got.values()) == total
    empty = collections.Counter((k[0], e) for k, v in model["errors"].items() for e in v
                                if e.startswith("empty field"))
    for key, n in empty.items():
        assert got[key] == n


def test_delta_write_matches_full_write(spark, both):
    root, _, result = both
    landing = {f: read_landing(spark, root, t) for f, t in
               (("survey", "survey_files"), ("web", "web_files"), ("external", "xml_files"))}
    delta = importer.import_feeds(spark, read_store(spark, root), landing,
                                  os.path.join(result.out, "..", "delta"), write="delta")
    for name in ("customers", "reviews", "raw_web_feedback", "raw_xml_reviews"):
        a = sorted(tuple(r) for r in getattr(result.tables, name).collect())
        b = sorted(tuple(r) for r in getattr(delta.tables, name).collect())
        assert a == b, name


def test_import_does_not_depend_on_partition_count(spark):
    root = os.path.join(data_root(), "sf0.001")
    landing = {f: read_landing(spark, root, t) for f, t in
               (("survey", "survey_files"), ("web", "web_files"), ("external", "xml_files"))}
    out = tempfile.mkdtemp(prefix="import-partitions-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            res = importer.import_feeds(spark, read_store(spark, root), landing, os.path.join(out, n))
            results.append((sorted(tuple(r) for r in res.tables.reviews.collect()),
                            sorted(tuple(r) for r in res.tables.customers.collect()),
                            sorted((r["source"], r["file"], r["position"]) for r in res.rejects.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_survey_records_are_checked_once(spark):
    """Customers and reviews both come from records that are checked and stored before."""
    landing = data.sample_landing(spark)["survey"]
    work, customers = tempfile.mkdtemp(prefix="checked-once-"), data.empty_store(spark).customers
    part, _ = importer._classify_survey(feeds.split_survey(landing), customers, "feed", spark, True, "strict", work)
    assert "header" not in part._jdf.queryExecution().optimizedPlan().toString()
    assert {r["position"]: r["valid"] for r in part.collect()} == {2: True, 3: True, 4: False, 5: True}


def test_stored_comments_are_folded_once(spark):
    """The join with the stored reviews needs no second folding to find NULLs, and a
    stored review without source or comment still holds no key.  Made-up comments."""
    stored = spark.createDataFrame([(1, 7, 1, 5, "Très bien", None, "web"), (2, 7, 1, 5, None, None, "web"),
                                    (3, 7, 1, 5, "Fine", None, None)], REVIEWS)
    new = spark.createDataFrame([(1, 7, "web", "tres BIEN"), (2, 7, "web", "Fine"), (3, 7, "web", None), (4, 7, "web", "")],
                                "seq long, customer_id long, feed string, comments string")
    left = importer.first_inserts(new, stored)
    filters = [line for line in left._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("regexp_replace" in line for line in filters)
    assert [r["comments"] for r in left.orderBy("comments").collect()] == [None, "", "Fine"]
