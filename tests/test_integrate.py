"""Customer insert and upsert order rules, staged appends, de-duplication
and id assignment.  All customers and comments here are made up."""

from __future__ import annotations

import csv
import datetime
import io
import os
import random

import pyarrow.parquet as pq

from reviewlake import jobs
from reviewlake.functions.text import fold
from reviewlake.operators import integrate
from reviewlake.sources import feeds
from tests import data, loader_model
from tests.conftest import data_root

T0 = datetime.datetime(2024, 3, 1, 12, 0)


def _bulk(spark, rows):
    body = "customer_id,name,email,region,rating,comments,review_date\n" + "".join(rows)
    split = feeds.split_survey(data.landing(spark, [("s.csv", T0, body)]))
    return integrate.bulk_load_survey(split)


def _stored(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, name string, email string, region string")


def test_bulk_load_by_position(spark):
    rows = _bulk(spark, [" 7 ,N, e@x.io ,R,+4,  c  ,2024-3-5\n", "x,N\n", "8,N,e,R,4,c,2024-3-5,extra\n"]).collect()
    assert [(r["position"], r["customer_id"], r["email"], r["rating"], r["comments"], r["review_date"])
            for r in rows] == [
        (2, 7, " e@x.io ", 4, "  c  ", datetime.date(2024, 3, 5)),
        (3, None, None, None, None, None),
        (4, 8, "e", 4, "c", datetime.date(2024, 3, 5))]


def test_first_wins_on_both_keys(spark):
    bulk = _bulk(spark, ["1,A,a@x.io,N,5,c,2024-01-01\n", "2,B,A@X.IO ,N,5,c,2024-01-01\n",
                         "2,C,b@x.io,N,5,c,2024-01-01\n"])
    out, added = integrate.insert_new_customers(spark, _stored(spark, []), integrate.survey_customer_records(bulk))
    assert sorted((r["customer_id"], r["email"]) for r in out.collect()) == [(1, "a@x.io"), (2, "b@x.io")]


def test_stored_customer_is_never_changed(spark):
    stored = _stored(spark, [(1, "Old", "old@x.io", "North")])
    bulk = _bulk(spark, ["1,New,new@x.io,South,5,c,2024-01-01\n"])
    out, _ = integrate.insert_new_customers(spark, stored, integrate.survey_customer_records(bulk))
    assert [tuple(r) for r in out.collect()] == [(1, "Old", "old@x.io", "North")]
    up = integrate.upsert_customers(spark, stored, bulk).collect()
    assert [tuple(r) for r in up] == [(1, "New", "old@x.io", "South")]


def test_upsert_last_record_wins_and_null_region_overwrites(spark):
    stored = _stored(spark, [(1, "Old", "old@x.io", "North")])
    bulk = _bulk(spark, ["5,First,old@x.io,East,5,c,2024-01-01\n", "9,Nine,n@x.io,West,5,c,2024-01-01\n",
                         "9,Later,zzz@x.io,,5,c,2024-01-01\n"])
    up = {r["customer_id"]: tuple(r) for r in integrate.upsert_customers(spark, stored, bulk).collect()}
    assert up[1] == (1, "First", "old@x.io", "East")
    assert up[9] == (9, "Later", "n@x.io", "")
    assert 5 not in up


def _model_first_wins(records, stored):
    ids = {c[0] for c in stored}
    emails = {loader_model.fold(c[2].strip()) for c in stored}
    added = []
    for cid, email in records:
        ek = loader_model.fold(email.strip())
        if cid not in ids and ek not in emails:
            ids.add(cid)
            emails.add(ek)
            added.append(cid)
    return added


def test_first_wins_matches_row_by_row_on_random_chains(spark):
    rng = random.Random(7)
    for trial in range(3):
        recs = [(rng.randint(1, 12), f"e{rng.randint(1, 12)}@x.io") for _ in range(40)]
        rows = [f"{cid},N,{email},R,5,c,2024-01-01\n" for cid, email in recs]
        stored = [(3, "S", "e5@x.io", "R")]
        out, added = integrate.insert_new_customers(spark, _stored(spark, stored),
                                                    integrate.survey_customer_records(_bulk(spark, rows)))
        assert sorted(r["customer_id"] for r in added.collect()) == sorted(_model_first_wins(recs, stored))


def test_a_long_chain_of_clashing_records_needs_few_jobs(spark):
    """Each record shares its id or its email with the one before, 10,000 times."""
    recs = [((i + 1) // 2 + 1, f"e{i // 2}@x.io") for i in range(10_000)]
    body = [f"{cid},N,{email},R,5,c,2024-01-01\n" for cid, email in recs]
    spark.sparkContext.setJobGroup("chain", "customers in a long chain")
    _, added = integrate.insert_new_customers(spark, _stored(spark, []), integrate.survey_customer_records(_bulk(spark, body)))
    got = sorted(r["customer_id"] for r in added.collect())
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == sorted(_model_first_wins(recs, []))
    assert len(got) == 5_000 and jobs_run < 1_000


def test_insert_new_customers_matches_model_on_tables(spark):
    root = os.path.join(data_root(), "odd")
    files = pq.read_table(os.path.join(root, "survey_files.parquet")).to_pylist()
    records = []
    for _, _, body in sorted({(r["file"], r["received_at"], r["body"]) for r in files}, key=lambda x: (x[1], x[0])):
        for row in list(csv.reader(io.StringIO(body, newline="")))[1:]:
            if row == []:
                continue
            cid = loader_model.int_text(row[0])
            email = row[2] if len(row) > 2 else None
            if cid is not None and email is not None and email.strip() != "":
                records.append((cid, email))
    stored = [(r["customer_id"], r["name"], r["email"], r["region"])
              for r in pq.read_table(os.path.join(root, "customers.parquet")).to_pylist()]
    got = {r["customer_id"] for r in jobs.insert_new_customers(spark, root).collect()} - {c[0] for c in stored}
    assert got == set(_model_first_wins(records, stored))


def test_dedup_incoming_first_wins_with_nulls(spark):
    raw = spark.createDataFrame(
        [(1, 5, 4, " Great "), (2, 5, 3, "GREAT"), (3, 5, 4, "Café"), (4, 5, 4, "cafe"), (5, None, 2, None),
         (6, None, 2, None), (7, 6, 1, "stored one")],
        "id bigint, customer_id bigint, rating int, comments string")
    stored = spark.createDataFrame([(100, 6, 3, 1, "Stored One ", None, "External")],
                                   "review_id bigint, customer_id bigint, product_id bigint, rating int, "
                                   "comments string, review_date date, source string")
    kept = [tuple(r) for r in integrate.dedup_incoming_reviews(raw, stored).collect()]
    assert kept == [(1, 5, 4, "Great"), (3, 5, 4, "Café"), (5, None, 2, None)]


def test_append_first_web_reviews_only_new_customers(spark):
    reviews = spark.createDataFrame([(10, 1, 2, 5, "x", None, "Web")],
                                    "review_id bigint, customer_id bigint, product_id bigint, rating int, "
                                    "comments string, review_date date, source string")
    raw = spark.createDataFrame([(1, '{"customer_id": 1, "rating": 5, "comments": "a"}'),
                                 (2, '{"customer_id": " 2 ", "rating": 4.5, "comments": 3}'),
                                 (3, '{"customer_id": 2, "rating": "3", "comments": "b"}'),
                                 (4, '[1, 2]')], "id bigint, payload string")
    out = integrate.append_first_web_reviews(reviews, raw, "2024-06-15").orderBy("review_id").collect()
    new = [(r["review_id"], r["customer_id"], r["rating"], r["comments"]) for r in out if r["review_id"] > 10]
    assert new == [(11, 2, None, None), (12, 2, 3, "b")]


def test_ids_in_load_order_are_dense_and_ordered(spark):
    df = spark.createDataFrame(
        [("b", T0, 5), ("a", T0, 9), ("a", T0, 2), ("c", T0 - datetime.timedelta(days=1), 1)],
        "file string, received_at timestamp, position bigint")
    out = integrate.ids_in_load_order(df, ["file", "received_at"], [df["received_at"], df["file"]], "position",
                                      100, "rid")
    got = [(r["file"], r["position"], r["rid"]) for r in out.orderBy("rid").collect()]
    assert got == [("c", 1, 101), ("a", 2, 102), ("a", 9, 103), ("b", 5, 104)]


def test_fold_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("Éast",), ("east",), (" East",)], "r string")
    assert df.groupBy(fold("r")).count().count() == 2
