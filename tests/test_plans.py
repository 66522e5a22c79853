"""Physical plans of the reports: no Python in the hot path, filters and
column selection reach the Parquet scan, and large inputs are reduced by a
hash aggregate before any sort-based step."""

from __future__ import annotations

import os

import pytest

from reviewlake import jobs
from tests.conftest import data_root

REPORTS = ["top_products", "complaints_by_category", "category_satisfaction", "region_engagement",
           "monthly_trend", "source_trend", "product_scorecard", "region_sentiment_summary",
           "full_feedback_view", "analysis_full_view", "check_constraints", "data_quality_scorecard"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_trend_filter_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.monthly_trend(spark, os.path.join(data_root(), "sf0.01")))
    assert "IsNotNull(review_date)" in plan
    assert "comments" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_product_reports_aggregate_before_joining(spark):
    plan = _plan(jobs.top_products(spark, os.path.join(data_root(), "sf0.01")))
    assert plan.index("HashAggregate") < plan.rindex("Scan parquet")
    assert "partial_count" in plan


@pytest.mark.parametrize("name", ["source_trend", "region_engagement", "complaints_by_category",
                                  "category_satisfaction", "region_category_satisfaction"])
def test_folded_grouping_hash_aggregates_first(spark, name):
    """The aggregate nearest the reviews scan is a hash aggregate; the sorting
    aggregate on the folded label only sees its reduced output."""
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.01"))
    lines = df._jdf.queryExecution().executedPlan().treeString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "reviews.parquet" in line)
    nearest = next(line for line in reversed(lines[:scan]) if "Aggregate(" in line)
    assert "HashAggregate(" in nearest
