"""Splitting delivered files: large ones in flat memory, and verdicts as whole-document parsers give them."""

from __future__ import annotations

import datetime
import json
import tracemalloc
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from reviewlake.sources import feeds
from tests import data

RECORDS = {
    "split_csv": ("customer_id,rating\n", "7,5\n", ""),
    "split_json": ("[0", ',{"customer_id": 7, "rating": 5}', "]"),
    "split_xml": ("<reviews>", "<review><customer_id>7</customer_id><rating>5</rating></review>", "</reviews>"),
}


def _delivery(body):
    return iter([pd.DataFrame({"file": ["f"], "received_at": pd.to_datetime(["2024-01-01"]), "body": [body]})])


@pytest.mark.parametrize("split", RECORDS)
def test_memory_does_not_grow_with_the_records_of_a_file(split):
    begin, record, end = RECORDS[split]
    peaks = []
    for n in (20_000, 80_000):
        body = begin + record * n + end
        batches = _delivery(body)
        tracemalloc.start()
        rows = sum(len(frame) for frame in getattr(feeds, split)(batches))
        peaks.append(tracemalloc.get_traced_memory()[1] - 5 * len(body) * (split == "split_csv"))
        tracemalloc.stop()
        assert rows >= n
    assert peaks[1] < 1.5 * peaks[0]


def test_many_files_of_one_batch_are_unpacked_a_few_at_a_time():
    sizes = [300_000] * 20 + [3_000_000, 0, 10]
    batch = pa.RecordBatch.from_pydict({"file": [str(k) for k in range(len(sizes) + 1)], "body": ["x" * n for n in sizes] + [None]})
    frames = list(feeds._few_at_a_time(iter([batch, batch.slice(0, 0)])))
    assert [f for frame in frames for f in frame["file"]] == batch.column("file").to_pylist()
    assert max(frame["body"].str.len().iloc[1:].sum() for frame in frames) <= feeds.PART_BYTES


@pytest.mark.parametrize("split", ["split_json", "split_xml"])
def test_junk_after_a_large_document_rejects_all_of_it(split):
    begin, record, end = RECORDS[split]
    rows = pd.concat(getattr(feeds, split)(_delivery(begin + record * 30_000 + end + " x")))
    assert rows[["position", "reason"]].values.tolist() == [[0, feeds.PARSE_ERROR]]


@pytest.mark.parametrize("body", [
    "", " ", "[]", " [ ] ", "[1]", "[1,]", "[,1]", "[1 2]", "[1", "1]", "[", "[]]", "[] []", "{}", "3", "[NaN]", "[[1], {\"a\": [2]}]\n",
    "\ufeff[1]", "[1]\u00a0", "nul", "null", '["a" , "b"]', '["\\ud800"]', "[" * 100_000])
def test_json_verdicts_equal_those_of_a_whole_parse(body):
    try:
        value = json.loads(body, parse_constant=feeds._reject_constant)
        expected = (None, len(value)) if isinstance(value, list) else (feeds.NOT_AN_ARRAY, 0)
    except (ValueError, RecursionError):
        expected = (feeds.PARSE_ERROR, 0)
    rows = pd.concat(feeds.split_json(_delivery(body)))
    assert (rows["reason"].iloc[0], len(rows) - 1) == expected


@pytest.mark.parametrize("body", [
    "", "<a/>", "<a><review/></a>", "<a><b><review/></b><review><rating> 5 </rating><rating>6</rating></review>t</a>", "<a>", "<a/>x",
    "<review><review><comments>x<i>y</i>z</comments></review></review>", "<a>&undefined;</a>", "<a/><b/>",
    '<?xml version="1.0" encoding="ISO-8859-1"?><a><review><comments>\u00e9\u4e2d</comments></review></a>'])
def test_xml_reviews_equal_those_of_a_whole_parse(body):
    try:
        found = ElementTree.fromstring(body).findall("review")
        expected = [None, *(tuple(r.findtext(n, default="") for n in feeds.FEED_FIELDS) for r in found)]
    except ElementTree.ParseError:
        expected = [feeds.PARSE_ERROR]
    rows = pd.concat(feeds.split_xml(_delivery(body)))
    assert [rows["reason"].iloc[0], *rows[list(feeds.FEED_FIELDS)].iloc[1:].itertuples(index=False, name=None)] == expected


def test_a_worker_receives_one_delivery_at_a_time(spark):
    # File names and texts are made up for the test.
    files = [(f"f{k % 30}", datetime.datetime(2024, 1, 1 + k // 30), "x" * k) for k in range(60)]
    seen = T.StructType([T.StructField("rows", T.LongType())])

    def count(frames):
        yield pd.DataFrame({"rows": [sum(len(frame) for frame in frames)]})

    deliveries = feeds.deliveries(data.landing(spark, files + files[:5]).coalesce(1))
    assert [r["rows"] for r in feeds.map_deliveries(deliveries, count, seen).collect()] == [1] * 60


def test_deliveries_of_one_name_and_time_are_all_split(spark):
    day = datetime.datetime(2024, 1, 1)
    landing = data.landing(spark, [("f", day, "a\n1"), ("f", day, "a\n2"), ("f", day, "a\n2"), ("f", day, "")])
    rows = feeds.split_survey(feeds.deliveries(landing)).collect()
    assert sorted((r["position"], r["fields"]) for r in rows) == [(1, []), (1, ["a"]), (1, ["a"]), (2, ["1"]), (2, ["2"])]
