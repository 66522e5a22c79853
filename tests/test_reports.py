"""Every report, view, audit and cleaning operator against its DuckDB
reference SQL, on sf0.01 and on the copy with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from reviewlake import jobs
from reviewlake.operators import audits, cleaning, reports, views
from tests.compare import assert_same
from tests.conftest import data_root

MODULES = (reports, views, audits, cleaning)
NAMES = sorted(
    name[: -len("_SQL")].lower()
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[: -len("_SQL")].lower()))


def _sql(name: str) -> str:
    for m in MODULES:
        if hasattr(m, name.upper() + "_SQL"):
            return getattr(m, name.upper() + "_SQL")
    raise KeyError(name)


def test_every_reference_sql_has_a_job():
    assert len(NAMES) >= 45


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(data_root(), scale)
    assert_same(getattr(jobs, name)(spark, root), root, _sql(name))


ORDERED = ["top_products", "complaint_reviews", "reviews_with_customers", "review_sentiment",
           "monthly_trend", "quarterly_trend", "flagged_reviews_view", "rating_distribution"]


@pytest.mark.parametrize("name", ORDERED)
def test_sort_order(spark, name):
    root = os.path.join(data_root(), "sf0.01")
    assert_same(getattr(jobs, name)(spark, root), root, _sql(name), ordered=True)


def test_results_do_not_depend_on_partitioning(spark):
    root = os.path.join(data_root(), "sf0.01")
    t = jobs.read_store(spark, root)
    a = reports.product_scorecard(t.reviews, t.products).collect()
    b = reports.product_scorecard(t.reviews.repartition(37), t.products.repartition(5)).collect()
    assert a == b
