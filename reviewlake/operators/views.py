"""Reusable wide views over the store.

Each view is a DataFrame function; `register_views` also registers them under
their own names with `createOrReplaceTempView`, so SQL users can query them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import sql as S
from reviewlake.functions.ratings import sentiment
from reviewlake.functions.text import complaint_type
from reviewlake.operators.reports import top_performing_products
from reviewlake.sources.store import Tables

FULL_FEEDBACK_COLUMNS = [
    "review_id", "customer_id", "customer_name", "email", "region", "product_id", "product_name",
    "category", "price", "rating", "comments", "review_date", "source",
]


def _wide(reviews: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    c = customers.select("customer_id", F.col("name").alias("customer_name"), "email", "region")
    p = products.select(F.col("product_id").alias("_pid"), F.col("name").alias("product_name"),
                        "category", "price")
    j = reviews.join(c, "customer_id", "inner")
    j = j.join(p, j["product_id"] == p["_pid"], "left")
    return j.select(
        "review_id", "customer_id", "customer_name", "email", "region",
        F.col("_pid").alias("product_id"), "product_name", "category", "price",
        "rating", "comments", "review_date", "source")


def full_feedback_view(reviews: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every review with a customer, its customer and product details and a
    rating-based sentiment label; product columns are NULL without a product."""
    return _wide(reviews, customers, products).withColumn("sentiment_label", sentiment("rating"))


_WIDE_SQL = """
SELECT r.review_id, c.customer_id, c.name AS customer_name, c.email, c.region,
       p.product_id, p.name AS product_name, p.category, p.price,
       r.rating, r.comments, r.review_date, r.source"""

FULL_FEEDBACK_VIEW_SQL = f"""{_WIDE_SQL}, {S.sentiment('r.rating')} AS sentiment_label
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
LEFT JOIN products p ON r.product_id = p.product_id
"""


def top_rated_products_view(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed products whose rounded average rating is at least 4."""
    return top_performing_products(reviews, products, 4).select(
        "product_id", "name", "category", "review_count", "avg_rating")


TOP_RATED_PRODUCTS_VIEW_SQL = f"""
SELECT * FROM (
  SELECT p.product_id, p.name, p.category, CAST(count(*) AS BIGINT) AS review_count,
         {S.mean_2dp('sum(r.rating)', 'count(r.rating)')} AS avg_rating
  FROM reviews r JOIN products p ON r.product_id = p.product_id
  GROUP BY p.product_id, p.name, p.category) t
WHERE avg_rating >= 4 ORDER BY avg_rating DESC
"""


def flagged_reviews_view(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Reviews rated 2 or lower with the customer's name and email."""
    c = customers.select("customer_id", F.col("name").alias("customer_name"), "email")
    out = reviews.where(F.col("rating") <= 2).join(c, "customer_id", "inner").select(
        "review_id", "customer_name", "email", "rating", "comments", "source", "review_date")
    return out.orderBy("rating", "review_id")


FLAGGED_REVIEWS_VIEW_SQL = """
SELECT r.review_id, c.name AS customer_name, c.email, r.rating, r.comments, r.source, r.review_date
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
WHERE r.rating <= 2 ORDER BY r.rating, r.review_id
"""


def analysis_full_view(reviews: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The wide view plus month, quarter, year, sentiment and first complaint type."""
    d = F.col("review_date")
    return _wide(reviews, customers, products).select(
        *FULL_FEEDBACK_COLUMNS,
        F.date_format(d, "yyyy-MM").alias("review_month"),
        F.quarter(d).cast("int").alias("review_quarter"),
        F.year(d).cast("int").alias("review_year"),
        sentiment("rating").alias("sentiment"),
        complaint_type("comments").alias("complaint_type"))


ANALYSIS_FULL_VIEW_SQL = f"""{_WIDE_SQL},
       strftime(r.review_date, '%Y-%m') AS review_month,
       CAST(quarter(r.review_date) AS INTEGER) AS review_quarter,
       CAST(year(r.review_date) AS INTEGER) AS review_year,
       {S.sentiment('r.rating')} AS sentiment, {S.complaint_type('r.comments')} AS complaint_type
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
LEFT JOIN products p ON r.product_id = p.product_id
"""


def register_views(tables: Tables) -> dict[str, DataFrame]:
    """Register the four views under their names; returns them by name."""
    r, c, p = tables.reviews, tables.customers, tables.products
    views = {
        "full_feedback_view": full_feedback_view(r, c, p),
        "top_rated_products_view": top_rated_products_view(r, p),
        "flagged_reviews_view": flagged_reviews_view(r, c),
        "analysis_full_view": analysis_full_view(r, c, p),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
