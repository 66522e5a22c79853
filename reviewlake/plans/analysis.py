"""The whole analysis in one go: every report, the analysis rows and the checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import audits, reports, views
from reviewlake.session import scratch_path
from reviewlake.sources import runs
from reviewlake.sources.store import Tables


def analysis_results(tables: Tables, per_product: DataFrame) -> dict[str, DataFrame]:
    """The 18 results by name.  `per_product` holds the rating sums of each
    reviewed product (`reports.product_rating_stats`), which three of them share."""
    c, p, r = tables.customers, tables.products, tables.reviews
    return {
        "top_products": reports.top_products(r, p, stats=per_product),
        "complaint_keyword_counts": reports.complaint_keyword_counts(r),
        "complaints_by_category": reports.complaints_by_category(r, p),
        "complaint_reviews": reports.complaint_reviews(r, c, p),
        "review_sentiment": reports.review_sentiment(r, c, p),
        "sentiment_summary": reports.sentiment_summary(r),
        "product_sentiment": reports.product_sentiment(r, p, stats=per_product),
        "monthly_trend": reports.monthly_trend(r),
        "quarterly_trend": reports.quarterly_trend(r),
        "source_trend": reports.source_trend(r),
        "category_satisfaction": reports.category_satisfaction(r, p, stats=per_product),
        "region_engagement": reports.region_engagement(c, r),
        "analysis_full_view": views.analysis_full_view(r, c, p),
        "table_row_counts": audits.table_row_counts(c, p, r),
        "duplicate_check": audits.duplicate_check(r),
        "orphaned_reviews": audits.orphaned_reviews(r, c),
        "invalid_ratings": audits.invalid_ratings(r),
        "null_dates": audits.null_dates(r),
    }


def run_analysis(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Write every result as a table of its name under `folder` and list their sizes.

    All results describe one state of the store, and readers see them together:
    those of a finished run replace those of the run before
    (`sources.runs.run_rows` with `last`)."""
    sums = scratch_path(spark, "product-ratings")
    reports.product_rating_stats(tables.reviews).write.parquet(sums)
    results = analysis_results(tables, spark.read.parquet(sums))
    runs.append_run(spark, folder, results)
    return reduce(DataFrame.union, [
        runs.run_rows(spark, folder, name, df.schema, last=True).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count") for name, df in results.items()])
