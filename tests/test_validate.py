"""Feed rules on hand-written records: one case per rule, plus whole-file faults.

All records here are made up for the tests, including the malformed files."""

from __future__ import annotations

import datetime

import pytest

from reviewlake.operators import validate
from reviewlake.sources import feeds
from tests import data

T0 = datetime.datetime(2024, 3, 1, 12, 0)
HEADER = "customer_id,name,email,region,rating,comments,review_date\n"


def _survey(spark, body):
    split = feeds.split_survey(data.landing(spark, [("s.csv", T0, body)]))
    return split


def _survey_errors(spark, rows: str):
    out = validate.validate_survey_rows(validate.survey_records(_survey(spark, HEADER + rows)))
    return [(r["position"], list(r["errors"])) for r in out.orderBy("position").collect()]


def test_survey_rules(spark):
    rows = (
        "1,Ann,ann@example.com,North,5,fine,2024-01-05\n"       # valid
        "2,Bo,,West,4,ok,2024-01-05\n"                          # empty email
        "3,Cy,  ,West,4,ok,2024-01-05\n"                        # blank email: two reasons
        "4,Di,a@b,West,4,ok,2024-01-05\n"                       # malformed email
        "5,Ed,ed@example.com,West, 4 ,ok,2024-1-5\n"            # padded rating, short date: valid
        "6,Fi,fi@example.com,West,4.0,ok,2024-02-30\n"          # 4.0 and Feb 30 rejected
        "7,Gu,gu@example.com,West,+4,ok,0000-01-01\n"           # year 0 rejected
        "C-17,Hu,hu@example.com,West,04,ok,2024-01-05\n"        # non-integer id
        "9,Io,io@example.com,West,٤,ok,2024\n"                  # non-ASCII digit, bare year
        "10,Jo,jo@example.com\n"                                # short row
    )
    got = dict(_survey_errors(spark, rows))
    assert got[2] == []
    assert got[3] == ["empty field 'email'"]
    assert got[4] == ["empty field 'email'", "invalid email '  '"]
    assert got[5] == ["invalid email 'a@b'"]
    assert got[6] == []
    assert got[7] == ["rating out of range '4.0'", "invalid date '2024-02-30'"]
    assert got[8] == ["invalid date '0000-01-01'"]
    assert got[9] == ["non-integer customer_id 'C-17'"]
    assert got[10] == ["rating out of range '٤'", "invalid date '2024'"]
    assert got[11] == ["empty field 'region'", "empty field 'rating'", "empty field 'comments'",
                       "empty field 'review_date'"]


def test_survey_header_by_name_and_quoting(spark):
    body = ("review_date,store_code,comments,rating,region,email,name,customer_id\r\n"
            '2024-01-05,S1,"Broken, ""badly""\nsecond line",2,North,ann@example.com,Ann,1\r\n')
    recs = validate.survey_records(_survey(spark, body)).collect()
    assert len(recs) == 1
    r = recs[0]
    assert (r["customer_id"], r["comments"], r["rating"], r["position"]) == (
        "1", 'Broken, "badly"\nsecond line', "2", 2)


@pytest.mark.parametrize("header,ok", [
    (HEADER, True),
    ("customer_id,name,e-mail,region,rating,comments,review_date\n", False),
    ("﻿" + HEADER, False),
    ("", False),
])
def test_survey_file_check(spark, header, ok):
    status = validate.survey_file_status(_survey(spark, header)).collect()
    assert [r["ok"] for r in status] == [ok]


@pytest.mark.parametrize("body,reason", [
    ("[]", None),
    ('  [{"a": 1}]  ', None),
    ('{"records": []}', "not an array"),
    ("[{'a': 1}]", "parse error"),
    ('[{"a": 1}] trailing', "parse error"),
    ('{"a": 1}\n{"a": 2}', "parse error"),
    ('[{"a": 1}', "parse error"),
    ("[NaN]", "parse error"),
])
def test_web_file_check(spark, body, reason):
    split = feeds.split_web(data.landing(spark, [("w.json", T0, body)]))
    status = validate.doc_file_status(split, "web").collect()
    assert [r["reason"] for r in status] == [reason]


@pytest.mark.parametrize("body,reason", [
    ("<reviews/>", None),
    ('<?xml version="1.0"?>\n<!-- made up --><reviews></reviews>\n', None),
    ("<reviews><review></reviews>", "parse error"),
    ("<reviews></reviews><reviews></reviews>", "parse error"),
    ("<reviews>a & b</reviews>", "parse error"),
    ("<reviews><review>", "parse error"),
])
def test_xml_file_check(spark, body, reason):
    split = feeds.split_external(data.landing(spark, [("x.xml", T0, body)]))
    status = validate.doc_file_status(split, "external").collect()
    assert [r["reason"] for r in status] == [reason]


def _customers(spark, ids):
    return spark.createDataFrame([(i, f"c{i}", f"c{i}@example.com", "North") for i in ids],
                                 "customer_id bigint, name string, email string, region string")


def test_web_rules(spark):
    body = """[
      {"customer_id": 1, "rating": 4.7, "comments": "ok"},
      {"customer_id": "2", "rating": true, "comments": "ok"},
      {"customer_id": 1, "rating": "4.5", "comments": "ok"},
      {"customer_id": 1, "rating": 5, "comments": ""},
      {"customer_id": 1, "rating": 5, "comments": 7},
      {"customer_id": null, "rating": 5, "comments": "ok"},
      {"rating": 5, "comments": "ok"},
      {"customer_id": 99, "rating": 5, "comments": "ok"},
      7,
      {"customer_id": 1, "rating": "", "comments": "ok", "channel": "app", "meta": {"k": 1}}
    ]"""
    split = feeds.split_web(data.landing(spark, [("w.json", T0, body)]))
    out = validate.validate_web_records(validate.web_elements(split), _customers(spark, [1, 2]))
    rows = {r["position"]: r for r in out.collect()}
    assert (rows[1]["valid"], rows[1]["customer_id"], rows[1]["rating"]) == (True, 1, 4)
    assert (rows[2]["valid"], rows[2]["customer_id"], rows[2]["rating"]) == (True, 2, 1)
    assert not rows[3]["valid"] and rows[3]["rating"] is None
    assert list(rows[4]["errors"]) == ["missing/empty key 'comments'"]
    assert not rows[5]["valid"]
    assert not rows[6]["valid"] and rows[6]["customer_id"] is None
    assert list(rows[7]["errors"]) == ["missing/empty key 'customer_id'"]
    assert list(rows[8]["errors"]) == ["customer_id 99 not in customers table"]
    assert list(rows[9]["errors"]) == ["record is not a JSON object"]
    assert len(rows[10]["errors"]) == 2
    assert all(len(r["errors"]) > 0 for r in rows.values() if not r["valid"])


def test_external_rules(spark):
    body = ("<reviews>"
            "<review><customer_id> 1 </customer_id><rating>5</rating><rating>1</rating></review>"
            "<review><rating>5</rating><customer_id>abc</customer_id><comments><![CDATA[a <b>]]></comments></review>"
            "<review><customer_id>0</customer_id><rating>9</rating></review>"
            "<batch><review><customer_id>1</customer_id><rating>5</rating></review></batch>"
            "<review><customer_id>12.5</customer_id><rating></rating><comments> x </comments></review>"
            "</reviews>")
    split = feeds.split_external(data.landing(spark, [("x.xml", T0, body)]))
    out = validate.validate_external_records(validate.xml_reviews(split), _customers(spark, [1]))
    rows = {r["position"]: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1]["valid"], rows[1]["customer_id"], rows[1]["comments"]) == (True, 1, "")
    assert list(rows[2]["errors"]) == ["non-integer customer_id 'abc'"]
    assert rows[2]["comments"] == "a <b>"
    assert list(rows[3]["errors"]) == ["rating out of range '9'", "customer_id 0 not in customers table"]
    assert list(rows[4]["errors"]) == ["missing <rating>", "non-integer customer_id '12.5'"]
    assert rows[4]["comments"] == "x"
