"""Identity clusters against union-find, approximate counts against exact
ones, frequent terms against a brute-force count, and the text model's
held-out quality."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq

from reviewlake import jobs
from reviewlake.operators import approx, identity, integrate, text_model
from reviewlake.sources import feeds
from reviewlake.sources.store import read_landing, read_table
from tests import loader_model
from tests.conftest import data_root


def _links(spark, root):
    bulk = integrate.bulk_load_survey(feeds.split_survey(feeds.deliveries(read_landing(spark, root, "survey_files"))))
    links = identity.email_links(read_table(spark, root, "customers"), bulk)
    return [(r["customer_id"], loader_model.fold(r["email"])) for r in links.collect()]


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, ek in links:
        find(cid)
        if ek in by_email:
            a, b = find(cid), find(by_email[ek])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_email[ek] = cid
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_clusters_match_union_find(spark):
    root = os.path.join(data_root(), "odd")
    expected = _union_find(_links(spark, root))
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in jobs.customer_identity_clusters(spark, root).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)], "u bigint, v bigint")
    nodes = spark.createDataFrame([(i,) for i in range(n + 1)], "node bigint")
    comp = identity.connected_components(spark, edges, nodes)
    assert {r["component"] for r in comp.collect()} == {0}


def test_components_of_a_chain_whose_ids_rise_then_fall(spark):
    n = 2000
    ids = [*range(0, n, 2), *range(n - 1, 0, -2)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "u bigint, v bigint")
    nodes = spark.createDataFrame([(i,) for i in ids], "node bigint")
    comp = identity.connected_components(spark, edges, nodes).collect()
    assert len(comp) == n and {r["component"] for r in comp} == {0}


def test_identity_conflicts_counts(spark):
    root = os.path.join(data_root(), "sf0.001")
    links = _links(spark, root)
    ids = collections.defaultdict(set)
    for cid, ek in links:
        ids[cid].add(ek)
    expected = {str(k): len(v) for k, v in ids.items() if len(v) >= 2}
    got = {r["value"]: r["linked"] for r in jobs.customer_identity_conflicts(spark, root).collect()
           if r["kind"] == "id"}
    assert got == expected


def test_approx_counts_within_five_percent(spark):
    root = os.path.join(data_root(), "sf0.01")
    reviews = pq.read_table(os.path.join(root, "reviews.parquet"), columns=["product_id", "customer_id"]).to_pylist()
    exact = collections.defaultdict(set)
    for r in reviews:
        if r["product_id"] is not None:
            exact[r["product_id"]].add(r["customer_id"])
    for row in jobs.approx_distinct_reviewers_by_product(spark, root).collect():
        true = len(exact[row["product_id"]])
        assert abs(row["approx_reviewers"] - true) <= 0.05 * true
    for row in jobs.approx_region_engagement(spark, root).collect():
        assert row["approx_customers"] >= 0 and row["approx_reviewers"] <= row["approx_customers"] * 1.05


def test_products_with_few_reviewers_need_no_full_size_counters(spark):
    reviews = spark.range(10).selectExpr("id % 3 AS product_id", "id % 2 AS customer_id")
    counts = approx.approx_distinct_reviewers_by_product(reviews)
    assert [tuple(r) for r in counts.collect()] == [(0, 4, 2.0), (1, 3, 2.0), (2, 3, 2.0)]
    # Spark's other estimate keeps over 1,000 registers (named MS) for every product.
    assert "MS[" not in counts._jdf.queryExecution().executedPlan().toString()


def test_top_terms_match_brute_force(spark):
    root = os.path.join(data_root(), "sf0.01")
    rows = pq.read_table(os.path.join(root, "reviews.parquet"), columns=["rating", "comments"]).to_pylist()
    counts = collections.Counter()
    for r in rows:
        if r["rating"] is not None and r["rating"] <= 2 and r["comments"] is not None:
            terms = {t for t in re.findall(r"[^\W\d_]+", r["comments"].lower()) if len(t) >= 3}
            counts.update(terms)
    got = [(r["term"], r["review_count"]) for r in approx.approx_top_comment_terms(
        read_table(spark, root, "reviews"), 20).collect()]
    assert len(got) == 20
    for term, n in got:
        assert n == counts[term]
    kth = sorted(counts.values(), reverse=True)[19]
    assert all(n >= kth for _, n in got)


def test_sentiment_model_beats_majority_by_ten_points(spark):
    root = os.path.join(data_root(), "sf0.01")
    reviews = read_table(spark, root, "reviews")
    predictions, metrics = text_model.comment_sentiment_model(reviews)
    m = metrics.first()
    assert m["holdout_accuracy"] >= m["majority_share"] + 0.10
    unrated = reviews.where("rating IS NULL").where("trim(comments) <> ''")
    assert predictions.count() == unrated.count()
    assert {r["predicted_sentiment"] for r in predictions.collect()} <= set(text_model.LABELS)
