"""File checks and daily arrival counts against a brute-force computation
over the landing tables."""

from __future__ import annotations

import collections
import datetime
import os

import pyarrow.parquet as pq
import pytest

from reviewlake import jobs
from tests import loader_model
from tests.conftest import data_root

TABLES = {"survey": "survey_files", "web": "web_files", "external": "xml_files"}


def _deliveries(root):
    out = {}
    for feed, table in TABLES.items():
        rows = pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()
        out[feed] = sorted({(r["file"], r["received_at"].astimezone(datetime.timezone.utc).replace(tzinfo=None),
                             r["body"]) for r in rows})
    return out


def _ok(feed, body):
    if feed == "survey":
        header, _ = loader_model.csv_records(body)
        return set(loader_model.SURVEY_FIELDS).issubset(header)
    if feed == "web":
        return loader_model.parse_json(body)[0] is None
    return loader_model.parse_xml(body)[0] is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_check_feed_files(spark, scale):
    root = os.path.join(data_root(), scale)
    expected = {(f, d[0], d[1]): _ok(f, d[2]) for f, ds in _deliveries(root).items() for d in ds}
    got = {(r["source"], r["file"], r["received_at"]): r["ok"] for r in jobs.check_feed_files(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_arrival_summary(spark, scale):
    root = os.path.join(data_root(), scale)
    expected = collections.defaultdict(lambda: [0, set(), 0, 0, 0])
    for feed, ds in _deliveries(root).items():
        first = {}
        for file, ts, _ in ds:
            first[file] = min(first.get(file, ts), ts)
        for file, ts, body in ds:
            e = expected[(feed, ts.date())]
            e[0] += 1
            e[1].add(file)
            e[2] += ts > first[file]
            e[3] += len(body.encode("utf-8"))
            e[4] += _ok(feed, body)
    want = {k: (v[0], len(v[1]), v[2], v[3], v[4]) for k, v in expected.items()}
    got = {(r["source"], r["day"]): (r["deliveries"], r["distinct_files"], r["resent"], r["bytes"], r["loadable"])
           for r in jobs.feed_arrival_summary(spark, root).collect()}
    assert got == want
