"""Pages with unusual markup, the mix along its reading order, and the corpus
pipeline from start to end."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from reviewlake.llm import html_text, mixing, sharding

LONG = "The harbour was quiet that morning, and the boats lay still. Nobody spoke, as the fog had not lifted yet."
ARTICLE = f"<article><h1>Harbour</h1><p>{LONG}</p><p>{LONG}</p></article>"
PLAIN = f"Harbour {LONG} {LONG}"


@pytest.mark.parametrize("html, text", [
    (f"<body><header><svg-icon></svg-icon><title-bar>Menu</title-bar></header>{ARTICLE}", PLAIN),
    (f"<head><title>T</title></head><body><svg/><svg viewBox='0 0'/>{ARTICLE}", PLAIN),
    (f"<body><div class='content has-sidebar'><p>{LONG}</p></div><div class='notice'><p>We use cookies, as all do.</p></div>", LONG),
    (f"<body><nav><ul><li><a href=/>Home</a></ul></nav><main><p>{LONG}</p><h2>Boats</h2><ul><li><a href=a>Heron</a>"
     f"<li><a href=b>Gull</a></ul><p>{LONG}</p></main>", f"{LONG} Boats Heron Gull {LONG}"),
    (f"<body><article><p>{LONG} So <math><mi>E</mi><mo>=</mo><mi>m</mi></math> holds.</p><div>A short note.</div></article>",
     f"{LONG} So E=m holds. A short note."),
    (f"<body>{ARTICLE}<section id='discussion'><div><p>Great piece, I was there too, and it was cold. Thanks.</p></div></section>",
     PLAIN),
])
def test_articles_in_unusual_markup(html, text):
    assert html_text.main_text(html) == text


def test_pages_without_rows_or_html(spark):
    schema = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", None, "x"), (None, None, ARTICLE, "x")], schema)
    assert sorted(map(tuple, html_text.extract_main_text(pages).collect()), key=str) == [
        (1, "u", "", 0), (1, "u", "", 0), (None, None, PLAIN, len(PLAIN))]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_mix_keeps_its_weights_along_the_reading_order(spark):
    sizes = {"a": 7000, "b": 2000, "c": 1000}
    rows = [(k * 10_000 + i, s, "one two three") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs, entropy=0.95).select("source", "_mix.position").collect()
    share = Counter(r["source"] for r in mixed)
    assert share["a"] < 6000 and share["c"] > 1500
    tenths = defaultdict(Counter)
    for r in mixed:
        assert 0 <= r["position"] <= 1
        tenths[min(int(r["position"] * 10), 9)][r["source"]] += 1
    for part in tenths.values():
        for source, n in share.items():
            assert abs(part[source] / part.total() - n / len(mixed)) < 0.04


def _check_shards(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    size = Counter()
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 16
        size[r["shard"]] += r["size"]
    target, largest = sum(size.values()) / shards, max(r["size"] for r in rows)
    assert set(size) <= set(range(shards)) and all(abs(size[k] - target) <= largest for k in range(shards))


def test_shards_of_whole_documents(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "é" * int(n), "own") for i, n in enumerate(rng.integers(0, 300, 900))]
    rows += rows[:300] + rows[:100] + [(None, None, "own"), (None, "x", "own"), (3, None, "own")]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(7), 5)
    found = got.collect()
    assert got.columns == ["doc_id", "text", "size", "shard", "slot"]
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows)
    _check_shards(found, 5)
    order = sorted(found, key=lambda r: (r["shard"], r["slot"]))
    at = defaultdict(list)
    for k, r in enumerate(order):
        at[r["doc_id"], r["text"]].append(k)
    assert min(b - a for places in at.values() for a, b in zip(places, places[1:])) > len(rows) / 5
    assert sharding.shard_documents(got.limit(0)).count() == 0


def test_pipeline_from_documents_to_shards(spark, sf001):
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert 0 < len({r["doc_id"] for r in rows}) < len(documents)
    assert all(r["text"] == documents[r["doc_id"]] for r in rows)
    _check_shards(rows, 40)
