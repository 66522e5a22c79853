"""Cleaning fixes and the referential actions of the store's keys.

Parquet tables are immutable, so each operator returns the new table; the
job layer writes it to a new folder rather than over its input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import trim_spaces
from reviewlake.sources.store import Tables

UNKNOWN_REGION = "Unknown"
REVIEW_COLUMNS = ["review_id", "customer_id", "product_id", "rating", "comments", "review_date", "source"]


def fill_unknown_region(customers: DataFrame) -> DataFrame:
    """NULL or exactly '' region becomes 'Unknown'; other values stay."""
    region = F.col("region")
    return customers.withColumn(
        "region", F.when(region.isNull() | (region == ""), F.lit(UNKNOWN_REGION)).otherwise(region))


FILL_UNKNOWN_REGION_SQL = """
SELECT customer_id, name, email, CASE WHEN region IS NULL OR region = '' THEN 'Unknown' ELSE region END AS region
FROM customers
"""


def clamp_ratings(reviews: DataFrame) -> DataFrame:
    """Ratings below 1 become 1 and above 5 become 5; NULL stays NULL."""
    r = F.col("rating")
    return reviews.withColumn("rating", F.when(r < 1, F.lit(1)).when(r > 5, F.lit(5)).otherwise(r))


CLAMP_RATINGS_SQL = """
SELECT review_id, customer_id, product_id,
       CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END AS rating,
       comments, review_date, source
FROM reviews
"""


def trim_comments(reviews: DataFrame) -> DataFrame:
    """Remove leading and trailing U+0020 from comments; NULL stays NULL."""
    return reviews.withColumn("comments", trim_spaces("comments"))


TRIM_COMMENTS_SQL = """
SELECT review_id, customer_id, product_id, rating, trim(comments, ' ') AS comments, review_date, source
FROM reviews
"""


def clean_counts(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """How many rows each cleaning fix changes, as one row."""
    region, r, c = F.col("region"), F.col("rating"), F.col("comments")
    regions = customers.agg(F.count(F.when(region.isNull() | (region == ""), 1)).alias("regions_filled"))
    fixes = reviews.agg(
        F.count(F.when(r < 1, 1)).alias("ratings_raised"),
        F.count(F.when(r > 5, 1)).alias("ratings_lowered"),
        F.count(F.when(c.startswith(" ") | c.endswith(" "), 1)).alias("comments_trimmed"))
    # Two one-row aggregates side by side via a union and a pivot, not a join.
    rows = regions.select(F.explode(F.array(
        F.struct(F.lit("regions_filled").alias("m"), F.col("regions_filled").alias("v")))).alias("x")).unionByName(
        fixes.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("m"), F.col(k).alias("v"))
            for k in ("ratings_raised", "ratings_lowered", "comments_trimmed")])).alias("x")))
    names = ["regions_filled", "ratings_raised", "ratings_lowered", "comments_trimmed"]
    wide = rows.select("x.m", "x.v").groupBy().pivot("m", names).agg(F.first("v"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


CLEAN_TABLES_SQL = """
SELECT CAST((SELECT count(*) FROM customers WHERE region IS NULL OR region = '') AS BIGINT) AS regions_filled,
       CAST((SELECT count(*) FROM reviews WHERE rating < 1) AS BIGINT) AS ratings_raised,
       CAST((SELECT count(*) FROM reviews WHERE rating > 5) AS BIGINT) AS ratings_lowered,
       CAST((SELECT count(*) FROM reviews WHERE starts_with(comments, ' ') OR ends_with(comments, ' ')) AS BIGINT)
         AS comments_trimmed
"""


def clean_tables(tables: Tables) -> tuple[Tables, DataFrame]:
    """Apply fill_unknown_region to customers and clamp_ratings then
    trim_comments to reviews; return the new tables and the change counts."""
    counts = clean_counts(tables.customers, tables.reviews)
    cleaned = tables.with_(customers=fill_unknown_region(tables.customers),
                           reviews=trim_comments(clamp_ratings(tables.reviews)))
    return cleaned, counts


def delete_customers(tables: Tables, ids: DataFrame) -> Tables:
    """Delete customers by id and, by cascade, every review of those ids.

    `ids` is a one-column DataFrame of customer_id values."""
    ids = ids.select(F.col(ids.columns[0]).cast("bigint").alias("customer_id")).distinct()
    customers = tables.customers.join(ids, "customer_id", "left_anti").select(*tables.customers.columns)
    reviews = tables.reviews.join(ids, "customer_id", "left_anti").select(*REVIEW_COLUMNS)
    return tables.with_(customers=customers, reviews=reviews)


def delete_products(tables: Tables, ids: DataFrame) -> Tables:
    """Delete products by id; their reviews stay with product_id set to NULL."""
    ids = ids.select(F.col(ids.columns[0]).cast("bigint").alias("_pid")).distinct()
    r = tables.reviews
    flagged = r.join(ids.withColumn("_hit", F.lit(True)), r["product_id"] == ids["_pid"], "left")
    reviews = flagged.withColumn(
        "product_id", F.when(F.col("_hit"), F.lit(None).cast("bigint")).otherwise(F.col("product_id"))
    ).select(*REVIEW_COLUMNS)
    products = tables.products.join(ids, tables.products["product_id"] == ids["_pid"], "left_anti")
    return tables.with_(products=products, reviews=reviews)


class KeyCollision(ValueError):
    """A new id equals an id that stays unmapped."""


def rekey_collisions(tables: list[DataFrame], key: str, mapping: DataFrame) -> DataFrame:
    """New ids that equal an id in use that is not itself being remapped."""
    used = tables[0].select(key)
    for t in tables[1:]:
        used = used.union(t.select(key))
    unmapped = used.distinct().join(mapping.select(F.col("old_id").alias(key)), key, "left_anti")
    return mapping.join(unmapped, mapping["new_id"] == unmapped[key], "left_semi")


def _rekey(tables: list[DataFrame], key: str, mapping: DataFrame, in_use: list[DataFrame]) -> list[DataFrame]:
    """The tables with `key` changed by an (old_id, new_id) mapping, all ids at
    once.  Raises `KeyCollision` when a new id would equal an id in use that
    keeps its value, or two old ids map to one new id."""
    mapping = mapping.select(F.col("old_id").cast("bigint"), F.col("new_id").cast("bigint")).distinct()
    merged = mapping.groupBy("new_id").agg(F.count_distinct("old_id").alias("n")).where("n > 1")
    if not rekey_collisions(in_use, key, mapping).isEmpty() or not merged.isEmpty():
        raise KeyCollision(f"new values of {key} collide with existing or other new ones")
    return [df.join(mapping, df[key] == mapping["old_id"], "left")
            .withColumn(key, F.coalesce("new_id", key)).select(*df.columns) for df in tables]


def rekey_customers(tables: Tables, mapping: DataFrame) -> Tables:
    """Change customer ids and carry the new ids over to reviews.  Ids that
    only reviews use count as in use."""
    both = [tables.customers, tables.reviews]
    customers, reviews = _rekey(both, "customer_id", mapping, both)
    return tables.with_(customers=customers, reviews=reviews)


def rekey_products(tables: Tables, mapping: DataFrame) -> Tables:
    """Change product ids and carry the new ids over to reviews; reviews
    without a product stay without."""
    products, reviews = _rekey([tables.products, tables.reviews], "product_id", mapping, [tables.products])
    return tables.with_(products=products, reviews=reviews)
