"""Customer history, erasure of customers, labels with one spelling, and returns after complaints."""

from __future__ import annotations

import datetime
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.functions.text import WHITESPACE
from reviewlake.operators import reports
from reviewlake.operators.history import customer_history
from reviewlake.schemas import CUSTOMERS, REVIEWS
from reviewlake.sources import trim
from reviewlake.sources.store import read_store, read_table, write_table
from tests.compare import assert_same
from tests.conftest import data_root
from tests.data import empty_store

TABLES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="customers-")


@pytest.mark.parametrize("name", TABLES)
def test_return_after_complaint(spark, name):
    root = os.path.join(data_root(), name)
    assert_same(jobs.return_after_complaint(spark, root), root, reports.RETURN_AFTER_COMPLAINT_SQL)


def test_follow_ups_of_one_day_and_their_rounding(spark):
    day = datetime.date
    rows = [(1, 7, 1, 1, "late", day(2024, 1, 1), "web"), (2, 7, 1, 2, "late again", day(2024, 1, 1), "web"),
            (4, 7, 1, 5, "fine", day(2024, 1, 3), "web"), (3, 7, 1, None, "?", day(2024, 1, 3), "web"),
            (5, 8, 1, 0, "no words", day(2024, 1, 3), "web"), (6, 9, 1, 1, "late", day(2024, 1, 3), "web")]
    reviews = spark.createDataFrame(rows, REVIEWS)
    customers = spark.createDataFrame([(7, "a", "a@b.test", None), (8, "b", "b@b.test", None)], CUSTOMERS)
    got = [tuple(r) for r in reports.return_after_complaint(reviews, customers).collect()]
    assert got == [(None, 1, 0, None, None), ("late", 2, 2, 2.0, None)]


def _versions(records, customers):
    """The history, record by record."""
    from tests.loader_model import fold

    out = defaultdict(list)
    last = {}
    for r in sorted(records, key=lambda r: (r["received_at"], r["file"], r["position"])):
        last[int(r["customer_id"].strip(WHITESPACE)), r["received_at"]] = r
    rows = [(c["customer_id"], None, c) for c in customers] + [(i, t, r) for (i, t), r in last.items()]
    for i, at, r in rows:
        name, email, region = (r[c] if r[c] is None else r[c].strip(WHITESPACE) for c in ("name", "email", "region"))
        version = (name, email, region or None)
        if not out[i] or [v and fold(v) for v in out[i][-1][:3]] != [v and fold(v) for v in version]:
            out[i].append((*version, at))
    return sorted(((i, n + 1, *v, own[n + 1][3] if n + 1 < len(own) else None)
                   for i, own in out.items() for n, v in enumerate(own)), key=lambda r: r[:2])


def test_customer_history(spark, sf001):
    from reviewlake.operators import validate
    from reviewlake.sources import feeds

    split = feeds.split_survey(feeds.deliveries(spark.read.parquet(os.path.join(sf001, "survey_files.parquet"))))
    records = validate.validate_survey_rows(validate.survey_records(split)).where("valid").collect()
    expected = _versions(records, read_table(spark, sf001, "customers").collect())
    got = sorted(map(tuple, jobs.customer_history(spark, sf001).collect()), key=lambda r: r[:2])
    assert got == expected
    assert any(r[1] > 1 for r in got)


def test_a_value_that_returns_is_a_new_version(spark):
    at = [datetime.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [("5", at[0], "f", 2, "Ana", "a@b.test", "East"), ("5", at[1], "f", 2, "Ana", "a@b.test", "West"),
            ("5", at[1], "f", 3, " ÁNA", "a@b.test", "east"), ("5", at[2], "g", 2, "Ana", "a@b.test", " ")]
    records = spark.createDataFrame(rows, "customer_id string, received_at timestamp, file string, position long, "
                                          "name string, email string, region string")
    stored = spark.createDataFrame([(5, "Ana", "a@b.test", None)], CUSTOMERS)
    got = customer_history(records, stored).orderBy("version").select("version", "region", F.day("valid_from"), F.day("valid_to"))
    assert [tuple(r) for r in got.collect()] == [(1, None, None, 1), (2, "East", 1, 3), (3, None, 3, None)]


# ---- erasure (the files are made up)


def test_records_leave_files_and_all_else_stays():
    text = 'id,comment\r\n1,"two\r\nlines"\r\n\r\n2,"a ""b"""\r\n3,c'
    assert trim.without_csv_records(text, {2}) == 'id,comment\r\n\r\n2,"a ""b"""\r\n3,c'
    assert trim.without_csv_records(text, {3, 4}) == 'id,comment\r\n1,"two\r\nlines"\r\n\r\n'
    assert trim.without_json_elements(' [ {"a": 1.0},\n [2, "],"] , 1e999]', {1}) == '[[2, "],"], 1e999]'
    assert trim.without_json_elements('["a"]', {1}) == "[]"
    text = ("<reviews><review><customer_id> 1<!-- x --> </customer_id></review><batch>é<review><x/><customer_id><![CDATA[2]]>"
            "</customer_id><customer_id>3</customer_id></review ></batch><review/></reviews>")
    assert [own for _, _, own in trim.xml_review_spans(text)] == [" 1 ", "2", ""]
    assert trim.without_xml_reviews(text, {1, 2}) == "<reviews><batch>é</batch><review/></reviews>"


def test_files_without_reviews_name_no_customers(spark):
    at = datetime.datetime(2024, 1, 1)
    files = [("a.xml", at, "<reviews/>"), ("b.xml", at, "<reviews>"), ("c.xml", at, "<reviews><review><customer_id>7</customer_id></review></reviews>")]
    landing = spark.createDataFrame(files, "file string, received_at timestamp, body string")
    for part in (landing, landing.coalesce(1), landing.where("file < 'c'")):
        assert [tuple(r) for r in trim.review_customers(part).collect()] == [("c.xml", at, 1, "7")] * part.where("file = 'c.xml'").count()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_erased_customers_do_not_come_back(spark, folder, name):
    root = os.path.join(data_root(), name)
    customers = read_table(spark, root, "customers")
    ids = customers.where("region IS NULL").select("customer_id")
    gone = {r[0] for r in ids.collect()}
    emails = {r[0].strip().lower() for r in customers.where("region IS NULL AND email IS NOT NULL").select("email").collect()}
    removed = {r[0]: r[1] for r in jobs.erase_customers(spark, root, ids, folder).collect()}
    assert len(removed) == 7
    assert removed["customers"] == customers.where("region IS NULL AND customer_id IS NOT NULL").count()
    assert removed["survey_files"] and removed["web_files"] and removed["xml_files"]
    write_table(read_table(spark, root, "products"), os.path.join(folder, "products.parquet"))
    for table in ("survey_files", "web_files", "xml_files"):
        assert spark.read.parquet(f"{folder}/{table}.parquet").count() == spark.read.parquet(f"{root}/{table}.parquet").count()
    again = jobs.erase_customers(spark, folder, ids, os.path.join(folder, "again")).collect()
    assert {r["removed"] for r in again} == {0}
    after = jobs.run_import(spark, folder, out=os.path.join(folder, "import")).tables
    assert not gone & {r[0] for r in after.reviews.select("customer_id").union(after.customers.select("customer_id")).collect()}
    assert not emails & {r[0].strip().lower() for r in after.customers.where("email IS NOT NULL").select("email").collect()}
