"""Input that is easy to lose: very long fields, broken characters, huge
numbers, payloads that are almost JSON, and words that differ in a vowel sign
only.  All records are made up for the test."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

from reviewlake import jobs
from reviewlake.functions.text import fold
from reviewlake.operators import integrate
from reviewlake.plans import importer
from reviewlake.sources import feeds, store
from tests import data

DAY = datetime.datetime(2024, 6, 15, 9, 30)
HEADER = "customer_id,name,email,region,rating,comments,review_date\n"


def _survey(spark, *lines):
    return data.landing(spark, [("s.csv", DAY, HEADER + "".join(lines))])


def test_every_record_beside_odd_ones_is_loaded(spark):
    long = "x" * 200_000
    survey = _survey(spark, "1,A,a@x.io,N,5,first,2024-01-01\n", f'2,B,b@x.io,N,5,"{long}",2024-01-01\n',
                     "3,C,c@x.io,N,5,last,2024-01-01\n")
    web = data.landing(spark, [
        ("w1.json", DAY, '[{"customer_id": 1, "rating": 4, "comments": "half \\ud800 pair"},'
                         ' {"customer_id": 2, "rating": 4, "comments": "good"}]'),
        ("w2.json", DAY, '[{"customer_id": 3, "rating": 4, "comments": "big", "n": ' + "9" * 5000 + "}]")])
    result = importer.import_feeds(spark, data.empty_store(spark), {"survey": survey, "web": web},
                                   os.path.join(tempfile.mkdtemp(prefix="odd-"), "out"))
    got = {r["source"]: (r["total"], r["reviews_inserted"]) for r in result.stats.collect()}
    assert got == {"survey": (3, 3), "web": (3, 3)}
    assert max(len(r["comments"]) for r in result.tables.reviews.collect()) == 200_000


def test_files_that_are_not_utf8_are_read(spark):
    folder = tempfile.mkdtemp(prefix="latin-")
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write((HEADER + "1,Zoë,a@x.io,N,5,café,2024-01-01\n").encode("latin-1"))
    with open(os.path.join(folder, "b.xml"), "wb") as f:
        f.write('<?xml version="1.0" encoding="ISO-8859-1"?><reviews><review><comments>café</comments></review></reviews>'
                .encode("latin-1"))
    rows = feeds.split_survey(feeds.read_survey_files(spark, folder)).where("position = 2").collect()
    assert rows[0]["fields"][0] == "1" and rows[0]["fields"][5].startswith("caf")
    rows = feeds.split_external(feeds.read_external_files(spark, folder)).where("position = 1").collect()
    assert rows[0]["comments"] == "café"


def test_fold_drops_accents_and_keeps_vowel_signs(spark):
    words = ["कि", "का", "ที่", "ทำ", "Café", "cafe", "Café", "ÉAST"]
    rows = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    got = {r["i"]: r["k"] for r in rows.select("i", fold("w").alias("k")).collect()}
    assert got[0] != got[1] and got[2] != got[3]
    assert got[4] == got[5] == got[6] == "cafe" and got[7] == "east"


def test_payloads_must_be_one_json_object(spark):
    good = {"customer_id": 5, "rating": 4, "comments": "ok"}
    text = json.dumps(good)
    payloads = [text, text + " junk", text + ", " + text, "[" + text + "]", text + '} {"a": 1', "7",
                '{"customer_id": 1, "customer_id": 6, "rating": "3", "comments": null}']
    raw = spark.createDataFrame(list(enumerate(payloads)), "id bigint, payload string")
    rows = {r["id"]: (r["customer_id"], r["rating"]) for r in integrate.extract_web_payloads(raw, "2024-06-15").collect()}
    assert rows == {0: (5, 4), 1: (None, None), 2: (None, None), 3: (None, None), 4: (None, None), 5: (None, None), 6: (6, 3)}


def _small_store(spark):
    t = data.empty_store(spark)
    reviews = spark.createDataFrame(
        [(7, 1, 2, 5, "old", datetime.date(2024, 1, 1), "web")], t.reviews.schema)
    customers = spark.createDataFrame([(1, "A", "a@x.io", "North"), (2, "B", "b@x.io", " ")], t.customers.schema)
    web = spark.createDataFrame([(1, '{"customer_id": 1, "rating": 4, "comments": "again"}'),
                                 (2, '{"customer_id": 2, "rating": 3, "comments": "new"}'), (3, "nothing")],
                                t.raw_web_feedback.schema)
    xml = spark.createDataFrame([(1, 1, 2, "x"), (2, None, 2, "y"), (3, 1, 2, "x")], t.raw_xml_reviews.schema)
    return t.with_(reviews=reviews, customers=customers, raw_web_feedback=web, raw_xml_reviews=xml)


def test_staged_appends(spark):
    t = _small_store(spark)
    bulk = integrate.bulk_load_survey(feeds.split_survey(_survey(
        spark, "1,A,a@x.io,N,5,one,2024-01-01\n", "x,B,b@x.io,N,5,two,2024-01-01\n", "3,C,c@x.io,N,5,one,2024-01-01\n")))

    def new(df):
        return [(r["customer_id"], r["comments"], r["source"]) for r in df.orderBy("review_id").collect()][1:]

    assert new(integrate.append_survey_reviews(t.reviews, bulk)) == [(1, "one", "survey"), (3, "one", "survey")]
    assert new(integrate.append_staged_xml(t.reviews, t.raw_xml_reviews, "2024-06-15")) == [
        (1, "x", "external"), (1, "x", "external")]
    assert new(integrate.append_first_web_reviews(t.reviews, t.raw_web_feedback, "2024-06-15")) == [(2, "new", "web")]
    both, _ = integrate.integrate_staged_sources(spark, t, bulk, "2024-06-15")
    assert new(both.reviews) == [(1, "again", "web"), (2, "new", "web"), (1, "x", "external"), (1, "x", "external")]
    assert sorted(r["customer_id"] for r in both.customers.collect()) == [1, 2, 3]


def test_seed_products_adds_only_missing_ids(spark):
    rows = [(1, "Other", "Other", "1.00"), (3, "Third", "New", "2.50")]
    got = {r["product_id"]: r["name"] for r in integrate.seed_products(spark, data.empty_store(spark).products, rows).collect()}
    assert got == {1: "Desk Lamp", 2: "Garden Hose", 3: "Third", 4: "Rain Coat"}


def test_streaming_jobs_read_table_folders_and_resume(spark):
    root, work = tempfile.mkdtemp(prefix="folders-"), tempfile.mkdtemp(prefix="progress-")
    t = _small_store(spark)
    store.write_store(t, root)
    for feed, table in (("survey", "survey_files"), ("web", "web_files"), ("external", "xml_files")):
        data.sample_landing(spark)[feed].write.parquet(os.path.join(root, f"{table}.parquet"))
    names = ("stream_monthly_trend", "stream_flagged_reviews", "stream_product_ratings_merge", "stream_feed_ingest")

    def run():
        return {n: [tuple(r) for r in getattr(jobs, n)(spark, root, os.path.join(work, n)).collect()] for n in names}

    first = run()
    assert first["stream_monthly_trend"] == [tuple(r) for r in jobs.monthly_trend(spark, root).collect()]
    assert first["stream_flagged_reviews"] == []
    assert [r[:2] for r in first["stream_product_ratings_merge"]] == [(2, 1)]
    assert {r[0]: r[1] for r in first["stream_feed_ingest"]} == {"survey": 4, "web": 3, "external": 3}
    assert run() == first
    spark.createDataFrame([(8, 1, 2, 1, "bad", datetime.date(2024, 1, 9), "web")], t.reviews.schema).write.mode(
        "append").parquet(os.path.join(root, "reviews.parquet"))
    second = run()
    assert [r[0] for r in second["stream_flagged_reviews"]] == [8]
    assert [r[:2] for r in second["stream_product_ratings_merge"]] == [(2, 2)]
    assert second["stream_monthly_trend"][0][1] == 2
