"""Streaming jobs fed in several batches, with more files arriving after a
first run on the same checkpoint, must end where the batch operators end."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from reviewlake.operators import reports, views
from reviewlake.plans import importer
from reviewlake.sources.store import read_landing, read_store
from reviewlake.streaming import jobs as streams
from tests.conftest import data_root


def _write_parts(table: pa.Table, order: list[int], parts: int) -> list[str]:
    """Write rows of `table` in `order` as `parts` files with increasing
    modification times; returns their paths in arrival order."""
    staging = tempfile.mkdtemp(prefix="stream-parts-")
    size = (len(order) + parts - 1) // parts
    now = time.time()
    paths = []
    for p in range(parts):
        path = os.path.join(staging, f"part-{p:03d}.parquet")
        pq.write_table(table.take(pa.array(order[p * size:(p + 1) * size], type=pa.int64())), path)
        os.utime(path, (now - 1000 + p, now - 1000 + p))
        paths.append(path)
    return paths


def _arrive(paths: list[str], folder: str) -> None:
    for p in paths:
        shutil.copy2(p, folder)


def _review_parts(root: str, parts: int) -> list[str]:
    """Reviews in descending id order, so old and new dates arrive mixed."""
    table = pq.read_table(os.path.join(root, "reviews.parquet"))
    ids = table.column("review_id").to_pylist()
    return _write_parts(table, sorted(range(len(ids)), key=lambda i: -ids[i]), parts)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_trend_resumes_after_restart(spark):
    root = os.path.join(data_root(), "sf0.01")
    parts = _review_parts(root, 4)
    folder, work = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="stream-trend-")
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    _arrive(parts[:2], folder)
    streams.stream_monthly_trend(spark, streams.read_review_stream(spark, folder, max_files=1), ckpt, out)
    _arrive(parts[2:], folder)
    final = streams.stream_monthly_trend(spark, streams.read_review_stream(spark, folder, max_files=1), ckpt, out)
    assert _rows(final) == _rows(reports.monthly_trend(read_store(spark, root).reviews))


def test_flagged_reviews_exactly_once(spark):
    root = os.path.join(data_root(), "sf0.01")
    parts = _review_parts(root, 3)
    folder, work = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="stream-flagged-")
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    t = read_store(spark, root)
    _arrive(parts[:1], folder)
    streams.stream_flagged_reviews(spark, streams.read_review_stream(spark, folder, max_files=1), t.customers,
                                   ckpt, out)
    _arrive(parts[1:], folder)
    got = streams.stream_flagged_reviews(spark, streams.read_review_stream(spark, folder, max_files=1),
                                         t.customers, ckpt, out)
    assert _rows(got) == _rows(views.flagged_reviews_view(t.reviews, t.customers))


def test_product_merge_independent_of_batching(spark):
    root = os.path.join(data_root(), "sf0.01")
    t = read_store(spark, root)
    results = []
    for n in (1, 5):
        folder, work = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="stream-merge-")
        parts = _review_parts(root, n)
        _arrive(parts[: n // 2 + 1], folder)
        args = (os.path.join(work, "ckpt"), os.path.join(work, "table"))
        streams.stream_product_ratings_merge(spark, streams.read_review_stream(spark, folder, max_files=1), *args)
        _arrive(parts[n // 2 + 1:], folder)
        got = streams.stream_product_ratings_merge(
            spark, streams.read_review_stream(spark, folder, max_files=1), *args)
        results.append(_rows(got))
    assert results[0] == results[1]
    stats = {r["product_id"]: (r["_n"], r["_m"]) for r in reports.product_rating_stats(t.reviews).collect()}
    assert {r[0]: (r[1], r[2]) for r in results[0]} == stats


def test_feed_ingest_in_windows_equals_one_time_ordered_import(spark):
    root = os.path.join(data_root(), "sf0.001")
    windows = 3
    tables = {"survey": "survey_files", "web": "web_files", "external": "xml_files"}
    every = pa.concat_arrays([pq.read_table(os.path.join(root, f"{t}.parquet")).column("received_at").combine_chunks()
                              for t in tables.values()])
    cuts = sorted(every.to_pylist())
    bounds = [cuts[len(cuts) * k // windows] for k in range(1, windows)]
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    folders, parts = {}, {}
    for feed, t in tables.items():
        table = pq.read_table(os.path.join(root, f"{t}.parquet"))
        ts = table.column("received_at").to_pylist()
        order = sorted(range(len(ts)), key=lambda i: ts[i])
        staging = tempfile.mkdtemp(prefix=f"{feed}-parts-")
        now = time.time()
        paths = []
        for w in range(windows):
            lo = bounds[w - 1] if w > 0 else None
            hi = bounds[w] if w < windows - 1 else None
            keep = [i for i in order if (lo is None or ts[i] >= lo) and (hi is None or ts[i] < hi)]
            path = os.path.join(staging, f"part-{w:03d}.parquet")
            pq.write_table(table.take(pa.array(keep, type=pa.int64())), path)
            os.utime(path, (now - 1000 + w, now - 1000 + w))
            paths.append(path)
        parts[feed] = paths
        folders[feed] = tempfile.mkdtemp(prefix=f"{feed}-in-")
    ckpt, store = os.path.join(work, "ckpt"), os.path.join(work, "store")

    def run():
        landing = {f: streams.read_landing_stream(spark, folders[f], max_files=1) for f in tables}
        return streams.stream_feed_ingest(spark, landing, root, ckpt, store)

    for f in tables:
        _arrive(parts[f][:1], folders[f])
    run()
    for f in tables:
        _arrive(parts[f][1:], folders[f])
    streamed = {r["source"]: tuple(r)[1:] for r in run().collect()}

    landing = {f: read_landing(spark, root, t) for f, t in tables.items()}
    once = importer.import_feeds(spark, read_store(spark, root), landing, os.path.join(work, "once"), order="time")
    expected = {r["source"]: tuple(r)[1:] for r in once.stats.collect()}
    assert streamed == expected
