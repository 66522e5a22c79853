"""The review database: named tables and views in Spark's catalog.

With a shared metastore every later session finds them by name.  Without one the
data still lasts: creating the database again at the same location names the tables
that lie there.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import sql as S
from reviewlake.operators.integrate import seed_products
from reviewlake.operators.views import FULL_FEEDBACK_VIEW_SQL
from reviewlake.schemas import STORE_TABLES
from reviewlake.sources.store import Tables, path_exists

# Reviews lie in buckets by customer and, within a bucket, sorted by product: the
# reviews of a customer are in one bucket, those of a product in few pages of each.
REVIEW_BUCKETS = 64
_LAYOUT = f"CLUSTERED BY (customer_id) SORTED BY (product_id) INTO {REVIEW_BUCKETS} BUCKETS"

_AVERAGE = "sign(sum(r.rating)) * ((abs(sum(r.rating)) * 200 + count(r.rating)) div (2 * count(r.rating))) / 100"
VIEWS = {
    "v_full_feedback": FULL_FEEDBACK_VIEW_SQL,
    "v_top_rated_products": f"""
SELECT * FROM (
  SELECT p.product_id, p.name, p.category, count(r.review_id) AS review_count,
         CAST(CASE WHEN count(r.rating) > 0 THEN {_AVERAGE} END AS DOUBLE) AS avg_rating
  FROM reviews r JOIN products p ON r.product_id = p.product_id
  GROUP BY p.product_id, p.name, p.category)
WHERE avg_rating >= 4""",
    "v_flagged_reviews": """
SELECT r.review_id, c.name AS customer_name, c.email, r.rating, r.comments, r.source, r.review_date
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id WHERE r.rating <= 2""",
    "v_analysis_full": f"""
SELECT r.review_id, c.customer_id, c.name AS customer_name, c.email, c.region,
       p.product_id, p.name AS product_name, p.category, p.price, r.rating, r.comments, r.review_date, r.source,
       date_format(r.review_date, 'yyyy-MM') AS review_month, quarter(r.review_date) AS review_quarter,
       year(r.review_date) AS review_year, {S.sentiment('r.rating')} AS sentiment,
       {S.complaint_type('r.comments')} AS complaint_type
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
LEFT JOIN products p ON r.product_id = p.product_id""",
}


def _create_table(spark: SparkSession, database: str, table: str, location: str, rows: DataFrame) -> None:
    """Name the data that lies at the table's location, or store the given rows there."""
    path = os.path.join(location, table)
    if path_exists(spark, path):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORE_TABLES[table].fields)
        layout = _LAYOUT if table == "reviews" else ""
        spark.sql(f"CREATE TABLE {database}.{table} ({columns}) USING parquet {layout} LOCATION '{path}'")
        return
    writer = rows.write
    if table == "reviews":
        writer = rows.repartition(REVIEW_BUCKETS, "customer_id").write.bucketBy(REVIEW_BUCKETS, "customer_id").sortBy("product_id")
    writer.option("path", path).saveAsTable(f"{database}.{table}")


def create_database(spark: SparkSession, database: str, location: str, tables: Tables, products: list[tuple]) -> DataFrame:
    """Create the database's tables, default products and views as far as they are
    absent, and list all nine with their numbers of rows.

    An absent table starts with the given rows; an existing one keeps its own.
    `products` are the default products (id, name, category, price), of which the
    missing ones are added.  The views read the tables at the time of use."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for table in STORE_TABLES:
        if not spark.catalog.tableExists(f"{database}.{table}"):
            _create_table(spark, database, table, location, getattr(tables, table))
    stored = spark.table(f"{database}.products")
    missing = seed_products(spark, stored, products).join(stored.select("product_id"), "product_id", "left_anti").checkpoint()
    if not missing.isEmpty():
        missing.write.insertInto(f"{database}.products")
    named = ", ".join(f"{t} AS (SELECT * FROM {database}.{t})" for t in ("customers", "products", "reviews"))
    for view, query in VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{view} AS WITH {named} {query}")
    sizes = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count")
        for kind, names in (("table", STORE_TABLES), ("view", VIEWS)) for name in names]
    return reduce(DataFrame.union, sizes)
