"""The sample of each feed through the import and the reports, against values
worked out by hand."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from reviewlake.operators import audits, reports, views
from reviewlake.plans import importer
from tests import data


@pytest.fixture(scope="module")
def loaded(spark):
    out = tempfile.mkdtemp(prefix="golden-")
    first = importer.import_feeds(spark, data.empty_store(spark), data.sample_landing(spark),
                                  os.path.join(out, "first"))
    return first, out


def _stats(result):
    return {r["source"]: r.asDict() for r in result.stats.collect()}


def _counts(result):
    return {k: (v["total"], v["customers_inserted"], v["reviews_inserted"], v["skipped_validation"],
                v["skipped_duplicate"]) for k, v in _stats(result).items()}


def test_first_load_counts(loaded):
    first, _ = loaded
    assert _counts(first) == {"survey": (4, 2, 2, 1, 1), "web": (3, 0, 2, 1, 0), "external": (3, 0, 2, 0, 1)}
    assert sorted((r["source"], r["position"]) for r in first.rejects.collect()) == [("survey", 4), ("web", 2)]


def test_loaded_reviews(loaded):
    first, _ = loaded
    rows = sorted((r["review_id"], r["customer_id"], r["product_id"], r["rating"], r["comments"],
                   r["review_date"], r["source"]) for r in first.tables.reviews.collect())
    day = datetime.date(2024, 6, 15)
    assert rows == [
        (1, 11, 1, 2, "Arrived late, box torn", datetime.date(2023, 11, 5), "survey"),
        (2, 12, 1, 5, "Bright and quiet", datetime.date(2023, 11, 20), "survey"),
        (3, 11, 2, 4, "Sturdy hose", day, "web"),
        (4, 12, 2, 1, "Poor fit, slow refund", day, "web"),
        (5, 12, 3, 3, "Average, does the job", day, "external"),
        (6, 11, 3, 5, "Works", day, "external"),
    ]
    assert first.tables.raw_web_feedback.count() == 2
    assert first.tables.raw_xml_reviews.count() == 2


def test_second_load_inserts_nothing(spark, loaded):
    first, out = loaded
    again = importer.import_feeds(spark, first.tables, data.sample_landing(spark), os.path.join(out, "second"))
    assert _counts(again) == {"survey": (4, 0, 0, 1, 3), "web": (3, 0, 0, 1, 2), "external": (3, 0, 0, 0, 3)}
    assert again.tables.raw_web_feedback.count() == 2


def test_reports_on_sample(loaded):
    t = loaded[0].tables
    r, c, p = t.reviews, t.customers, t.products
    top = {x["product_id"]: (x["total_reviews"], x["avg_rating"], x["positive_count"], x["negative_count"])
           for x in reports.top_products(r, p).collect()}
    assert top == {1: (2, 3.5, 1, 1), 2: (2, 2.5, 1, 1)}
    kw = reports.complaint_keyword_counts(r).first().asDict()
    assert kw == dict(damaged=0, late=1, defective=0, broken=0, poor=1, slow=1, average_mentions=1, total_reviews=6)
    types = {x["review_id"]: x["complaint_type"] for x in views.analysis_full_view(r, c, p).collect()}
    assert {k: v for k, v in types.items() if v} == {1: "late", 4: "poor", 5: "average quality"}
    summary = [(x["sentiment"], x["review_count"], x["percentage"]) for x in reports.sentiment_summary(r).collect()]
    assert sorted(summary) == [("Negative", 2, 33.3), ("Neutral", 1, 16.7), ("Positive", 3, 50.0)]
    monthly = [(x["month"], x["review_count"], x["avg_rating"], x["positive_reviews"], x["negative_reviews"])
               for x in reports.monthly_trend(r).collect()]
    assert monthly == [("2023-11", 2, 3.5, 1, 1), ("2024-06", 4, 3.25, 2, 1)]
    reg = {x["region"]: (x["unique_customers"], x["total_reviews"], x["avg_rating"], x["positive_reviews"])
           for x in reports.region_engagement(c, r).collect()}
    assert reg == {"East": (1, 3, 3.67, 2), "Central": (1, 3, 3.0, 1)}
    assert [x["product_id"] for x in reports.top_performing_products(r, p).collect()] == []
    assert sorted(x["review_id"] for x in views.flagged_reviews_view(r, c).collect()) == [1, 4]
    assert audits.distinct_review_keys(r).first().asDict() == dict(total_reviews=6, distinct_keys=6, difference=0)
    dist = {x["rating"]: x["count"] for x in audits.rating_distribution(r).collect()}
    assert dist == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2}


def test_empty_reviews_give_null_keyword_counts(spark):
    t = data.empty_store(spark)
    kw = reports.complaint_keyword_counts(t.reviews).first().asDict()
    assert kw["late"] is None and kw["total_reviews"] == 0
    assert reports.sentiment_summary(t.reviews).count() == 0


def test_lenient_profile(spark):
    """Presence checks only; constraint breaches are rejected; skipped
    records are not counted.  All records are made up for the test."""
    csv_body = ("customer_id,name,email,region,rating,comments,review_date\n"
                "1, Avery ,not-an-email, North ,5, Fine ,2024-01-01\n"
                "2,Blake,b@example.com,West,x,Bad rating,2024-01-02\n"
                "3,Casey,c@example.com,South,4,,\n")
    json_body = ('[{"customer_id": 1, "rating": 4, "comments": "ok"}, {"customer_id": 1, "comments": "no rating"},'
                 ' {"customer_id": 9, "rating": 4, "comments": "nobody"}]')
    xml_body = ("<reviews><review><customer_id>1</customer_id><rating>5</rating></review>"
                "<review><customer_id></customer_id><rating>5</rating></review></reviews>")
    landing = {"survey": data.landing(spark, [("s.csv", data.RUN_DAY, csv_body)]),
               "web": data.landing(spark, [("w.json", data.RUN_DAY, json_body)]),
               "external": data.landing(spark, [("x.xml", data.RUN_DAY, xml_body)])}
    out = tempfile.mkdtemp(prefix="lenient-")
    res = importer.import_feeds(spark, data.empty_store(spark), landing, os.path.join(out, "a"), profile="lenient")
    s = _stats(res)
    assert (s["survey"]["total"], s["survey"]["reviews_inserted"], s["survey"]["skipped_validation"]) == (3, 2, 1)
    assert s["survey"]["customers_inserted"] == 2
    assert (s["web"]["total"], s["web"]["reviews_inserted"], s["web"]["skipped_validation"]) == (2, 1, 1)
    assert (s["external"]["total"], s["external"]["reviews_inserted"]) == (1, 1)
    names = {r["customer_id"]: r["name"] for r in res.tables.customers.collect()}
    assert names[1] == " Avery "
    again = importer.import_feeds(spark, res.tables, landing, os.path.join(out, "b"), profile="lenient")
    assert all(r["reviews_inserted"] == 0 for r in again.stats.collect())
