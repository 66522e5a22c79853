"""Approximate distinct counts and frequent comment terms.

Distinct counts use Spark's HyperLogLog sketches (`hll_sketch_agg`), which
merge map-side, so a product or region holding a large share of all reviews
costs one small sketch per task instead of a shuffle of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import fold

# Log2 of the mergeable HLL sketch size (2^14 buckets, about 0.8% error).
DEFAULT_LG_K = 14
# A term is a maximal run of Unicode letters, at least three long.
TERM_PATTERN = r"\p{L}{3,}"


def approx_region_engagement(customers: DataFrame, reviews: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per region: estimated customers and reviewers, exact review count.

    Sketches are built per raw region value by a hash aggregate, then merged
    per case- and accent-insensitive region group, so only one sketch per
    distinct raw value reaches the folded grouping."""
    per_customer = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = customers.select("customer_id", "region").join(per_customer, "customer_id", "left")
    per_value = joined.groupBy("region").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("_all"),
        F.hll_sketch_agg(F.when(F.col("_n") > 0, F.col("customer_id")), lg_k).alias("_rev"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("_n"))
    out = per_value.groupBy(fold("region").alias("_rk")).agg(
        F.min("region").alias("region"),
        F.hll_sketch_estimate(F.hll_union_agg("_all")).cast("double").alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("_rev")).cast("double").alias("approx_reviewers"),
        F.sum("_n").cast("bigint").alias("total_reviews"))
    return out.drop("_rk").orderBy(F.col("region").asc_nulls_first())


def approx_distinct_reviewers_by_product(reviews: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per product_id: exact review count and estimated distinct reviewers.

    These sketches grow with what they have counted, so many products with few
    reviews each need little memory."""
    return (reviews.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("total_reviews"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("approx_reviewers"))
            .orderBy("product_id"))


def comment_terms(reviews: DataFrame) -> DataFrame:
    """(review_id, term) once per distinct term of each low-rated comment."""
    low = reviews.where((F.col("rating") <= 2) & F.col("comments").isNotNull())
    terms = F.array_distinct(F.regexp_extract_all(F.lower("comments"), F.lit(TERM_PATTERN), 0))
    return low.select("review_id", F.explode(terms).alias("term"))


def approx_top_comment_terms(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k terms held by most low-rated reviews (ties by term).

    Counts are exact: the term vocabulary is small next to the reviews, and
    the per-term counts are combined map-side before the shuffle."""
    counts = comment_terms(reviews).groupBy("term").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.orderBy(F.col("review_count").desc(), F.col("term")).limit(k)
