"""Cleaning fixes and referential actions on small hand-written stores.
All customers and comments here are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from reviewlake.operators import cleaning
from reviewlake.schemas import CUSTOMERS, REVIEWS
from tests import data

D = datetime.date(2024, 1, 1)


def _store(spark):
    t = data.empty_store(spark)
    customers = spark.createDataFrame(
        [(1, "Ann", "ann@example.com", None), (2, "Bo", "bo@example.com", ""), (3, "Cy", "cy@example.com", " ")],
        CUSTOMERS)
    reviews = spark.createDataFrame(
        [(10, 1, 1, 0, " ok ", D, "survey"), (11, 2, 2, 7, "\tfine ", D, "web"), (12, 3, None, None, None, D, "web"),
         (13, 99, 3, 3, "   ", D, "external")], REVIEWS)
    return t.with_(customers=customers, reviews=reviews)


def test_clean_tables_counts_and_is_idempotent(spark):
    t = _store(spark)
    cleaned, counts = cleaning.clean_tables(t)
    assert counts.first().asDict() == dict(regions_filled=2, ratings_raised=1, ratings_lowered=1,
                                           comments_trimmed=3)
    regions = {r["customer_id"]: r["region"] for r in cleaned.customers.collect()}
    assert regions == {1: "Unknown", 2: "Unknown", 3: " "}
    rows = {r["review_id"]: (r["rating"], r["comments"]) for r in cleaned.reviews.collect()}
    assert rows == {10: (1, "ok"), 11: (5, "\tfine"), 12: (None, None), 13: (3, "")}
    again = cleaning.clean_counts(cleaned.customers, cleaned.reviews).first().asDict()
    assert again == dict(regions_filled=0, ratings_raised=0, ratings_lowered=0, comments_trimmed=0)


def test_delete_customers_cascades_even_without_a_customer(spark):
    t = _store(spark)
    ids = spark.createDataFrame([(1,), (99,), (12345,)], "customer_id bigint")
    out = cleaning.delete_customers(t, ids)
    assert sorted(r["customer_id"] for r in out.customers.collect()) == [2, 3]
    assert sorted(r["review_id"] for r in out.reviews.collect()) == [11, 12]


def test_delete_products_keeps_reviews_without_product(spark):
    t = _store(spark)
    out = cleaning.delete_products(t, spark.createDataFrame([(1,), (3,)], "product_id bigint"))
    assert sorted(r["product_id"] for r in out.products.collect()) == [2, 4]
    rows = {r["review_id"]: r["product_id"] for r in out.reviews.collect()}
    assert rows == {10: None, 11: 2, 12: None, 13: None}
    assert out.reviews.columns == t.reviews.columns


def test_rekey_moves_reviews_and_rejects_collisions(spark):
    t = _store(spark)
    mapping = spark.createDataFrame([(1, 101), (2, 102)], "old_id bigint, new_id bigint")
    out = cleaning.rekey_customers(t, mapping)
    assert sorted(r["customer_id"] for r in out.customers.collect()) == [3, 101, 102]
    assert {r["review_id"]: r["customer_id"] for r in out.reviews.collect()} == {10: 101, 11: 102, 12: 3, 13: 99}
    with pytest.raises(cleaning.KeyCollision):
        cleaning.rekey_customers(t, spark.createDataFrame([(1, 3)], "old_id bigint, new_id bigint"))
    with pytest.raises(cleaning.KeyCollision):
        cleaning.rekey_customers(t, spark.createDataFrame([(1, 99)], "old_id bigint, new_id bigint"))
    with pytest.raises(cleaning.KeyCollision):
        cleaning.rekey_customers(t, spark.createDataFrame([(1, 7), (2, 7)], "old_id bigint, new_id bigint"))
    swapped = cleaning.rekey_customers(t, spark.createDataFrame([(1, 2), (2, 1)], "old_id bigint, new_id bigint"))
    assert {r["review_id"]: r["customer_id"] for r in swapped.reviews.collect()}[10] == 2
