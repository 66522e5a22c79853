"""Feed files on storage round-trip into the same import as landing rows,
and a new store starts empty and leaves existing tables alone."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from reviewlake.plans import importer
from reviewlake.sources import feeds
from reviewlake.sources.store import create_store, read_landing, read_store
from tests.conftest import data_root


def test_files_on_disk_import_like_landing_rows(spark):
    root = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="feed-files-")
    tables = {"survey": "survey_files", "web": "web_files", "external": "xml_files"}
    for feed, table in tables.items():
        rows = pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()
        seen = {}
        for r in sorted(rows, key=lambda r: r["received_at"]):
            if r["file"] in seen:
                continue
            seen[r["file"]] = r
            path = os.path.join(folder, feed, r["file"].replace("/", "_"))
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write(r["body"])
            ts = r["received_at"].timestamp()
            os.utime(path, (ts, ts))
    readers = {"survey": feeds.read_survey_files, "web": feeds.read_web_files, "external": feeds.read_external_files}
    from_disk = {f: readers[f](spark, os.path.join(folder, f)) for f in tables}
    assert {f: d.count() for f, d in from_disk.items()} == {
        f: len({r["file"] for r in pq.read_table(os.path.join(root, f"{t}.parquet")).to_pylist()})
        for f, t in tables.items()}
    out = tempfile.mkdtemp(prefix="disk-import-")
    got = importer.import_feeds(spark, read_store(spark, root), from_disk, os.path.join(out, "disk"))
    # the same first deliveries, taken from the landing tables
    first = {f: read_landing(spark, root, t) for f, t in tables.items()}
    firsts = {}
    for f, df in first.items():
        earliest = df.groupBy("file").agg({"received_at": "min"}).withColumnRenamed("min(received_at)", "received_at")
        firsts[f] = df.join(earliest, ["file", "received_at"], "left_semi")
    want = importer.import_feeds(spark, read_store(spark, root), firsts, os.path.join(out, "landing"))
    def counts(res):
        return {r["source"]: tuple(r)[1:] for r in res.stats.collect()}
    assert counts(got) == counts(want)


def test_create_store_keeps_existing_tables(spark):
    root = tempfile.mkdtemp(prefix="new-store-")
    assert sorted(create_store(spark, root)) == sorted(
        ["customers", "products", "reviews", "raw_web_feedback", "raw_xml_reviews"])
    assert create_store(spark, root) == []
    t = read_store(spark, root)
    assert t.reviews.count() == 0 and t.reviews.columns[0] == "review_id"
