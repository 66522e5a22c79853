"""Data-quality audits of the store: sizes, orphans, duplicate keys, rating
checks, declared-constraint breaches and a one-row scorecard.

All audits are aggregates; results with several parts are built as a union
of small aggregates, never by joining single-row frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import sql as S
from reviewlake.functions.ratings import RATING_LABELS, UNKNOWN_LABEL, rating_label
from reviewlake.functions.text import fold, strip


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _metric(df: DataFrame, metric: str, value: Column, **lits: str) -> DataFrame:
    cols = [F.lit(v).alias(k) for k, v in lits.items()]
    return df.agg(value.cast("bigint").alias("value")).select(*cols, F.lit(metric).alias("metric"), "value")


def table_row_counts(customers: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Three rows of (table_name, row_count)."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in (("customers", customers), ("products", products), ("reviews", reviews))])


TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'reviews', CAST(count(*) AS BIGINT) FROM reviews
"""


def orphan_rows(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Reviews whose customer_id matches no customer."""
    return reviews.join(customers.select("customer_id"), "customer_id", "left_anti")


def orphaned_reviews(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: the number of reviews whose customer does not exist."""
    return orphan_rows(reviews, customers).agg(F.count(F.lit(1)).alias("orphaned_reviews"))


ORPHANED_REVIEWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS orphaned_reviews FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
"""


def duplicate_check(reviews: DataFrame) -> DataFrame:
    """Rows minus distinct text keys customer_id|source|comments (NULL when
    source or comments is NULL, and NULL keys are not distinct values)."""
    key = F.concat(F.col("customer_id").cast("string"), F.lit("|"), F.col("source"), F.lit("|"),
                   F.col("comments"))
    return reviews.agg(
        (F.count(F.lit(1)) - F.count_distinct(fold(key))).alias("duplicates_found")).select(
        F.lit("Duplicate reviews").alias("check_name"), "duplicates_found")


DUPLICATE_CHECK_SQL = f"""
SELECT 'Duplicate reviews' AS check_name,
       CAST(count(*) - count(DISTINCT {S.fold("CAST(customer_id AS VARCHAR) || '|' || source || '|' || comments")})
            AS BIGINT) AS duplicates_found
FROM reviews
"""


def _key_counts(reviews: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct (customer_id, source, comments) keys with NULL equal to NULL."""
    if exact:
        keys = [F.col("customer_id"), F.col("source"), F.col("comments")]
    else:
        keys = [F.col("customer_id"), fold("source").alias("_s"), fold("comments").alias("_c")]
    return reviews.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def distinct_review_keys(reviews: DataFrame) -> DataFrame:
    """Total reviews, distinct case- and accent-insensitive keys, difference."""
    return _key_counts(reviews).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.count(F.lit(1)).alias("distinct_keys")).select(
        "total_reviews", "distinct_keys", (F.col("total_reviews") - F.col("distinct_keys")).alias("difference"))


DISTINCT_REVIEW_KEYS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_reviews,
       CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id, {S.fold('source')}, {S.fold('comments')}
                                   FROM reviews)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, {S.fold('source')},
                                              {S.fold('comments')} FROM reviews)) AS BIGINT) AS difference
FROM reviews
"""


def invalid_ratings(reviews: DataFrame) -> DataFrame:
    """One row: non-NULL ratings outside 1 to 5."""
    r = F.col("rating")
    return reviews.agg(F.count(F.when((r < 1) | (r > 5), 1)).alias("invalid_ratings"))


INVALID_RATINGS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS invalid_ratings FROM reviews WHERE rating NOT BETWEEN 1 AND 5
"""


def null_dates(reviews: DataFrame) -> DataFrame:
    """One row: reviews without a date."""
    return reviews.agg(F.count(F.when(F.col("review_date").isNull(), 1)).alias("null_dates"))


NULL_DATES_SQL = "SELECT CAST(count(*) AS BIGINT) AS null_dates FROM reviews WHERE review_date IS NULL"


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per rating value, NULL included, ordered NULL first."""
    return reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("rating").asc_nulls_first())


RATING_DISTRIBUTION_SQL = """
SELECT rating, CAST(count(*) AS BIGINT) AS count FROM reviews GROUP BY rating ORDER BY rating NULLS FIRST
"""


def rating_distribution_labelled(reviews: DataFrame) -> DataFrame:
    """Reviews per rating value with a word label ('?' outside 1 to 5)."""
    return rating_distribution(reviews).select(
        "rating", rating_label("rating").alias("label"), "count").orderBy(F.col("rating").asc_nulls_first())


def _label_sql(x: str) -> str:
    arms = " ".join(f"WHEN {x} = {k} THEN '{v}'" for k, v in RATING_LABELS.items())
    return f"CASE {arms} ELSE '{UNKNOWN_LABEL}' END"


RATING_DISTRIBUTION_LABELLED_SQL = f"""
SELECT rating, {_label_sql('rating')} AS label, CAST(count(*) AS BIGINT) AS count
FROM reviews GROUP BY rating ORDER BY rating NULLS FIRST
"""


def import_summary(customers: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Post-load summary as one long (section, metric, value) table."""
    counts = table_row_counts(customers, products, reviews).select(
        F.lit("counts").alias("section"), F.col("table_name").alias("metric"),
        F.col("row_count").alias("value"))
    integrity = orphaned_reviews(reviews, customers).select(
        F.lit("integrity").alias("section"), F.lit("orphaned_reviews").alias("metric"),
        F.col("orphaned_reviews").alias("value"))
    keys = _key_counts(reviews, exact=True).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("t"), F.count(F.lit(1)).alias("d"))
    dup = keys.select(F.lit("duplicates").alias("section"), F.explode(F.array(
        F.struct(F.lit("total_reviews").alias("metric"), F.col("t").alias("value")),
        F.struct(F.lit("distinct_keys").alias("metric"), F.col("d").alias("value")),
        F.struct(F.lit("difference").alias("metric"), (F.col("t") - F.col("d")).alias("value")))).alias("x")
    ).select("section", "x.metric", "x.value")
    dist = reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("value"))
    ratings = dist.select(F.lit("ratings").alias("section"),
                          F.coalesce(F.col("rating").cast("string"), F.lit("NULL")).alias("metric"),
                          "value")
    labels = dist.groupBy(rating_label("rating").alias("metric")).agg(
        F.sum("value").cast("bigint").alias("value")).select(
        F.lit("rating_labels").alias("section"), "metric", "value")
    return _union([counts, integrity, dup, ratings, labels])


IMPORT_SUMMARY_SQL = f"""
SELECT 'counts' AS section, 'customers' AS metric, CAST(count(*) AS BIGINT) AS value FROM customers
UNION ALL SELECT 'counts', 'products', count(*) FROM products
UNION ALL SELECT 'counts', 'reviews', count(*) FROM reviews
UNION ALL SELECT 'integrity', 'orphaned_reviews', count(*) FROM reviews r
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
UNION ALL SELECT 'duplicates', 'total_reviews', count(*) FROM reviews
UNION ALL SELECT 'duplicates', 'distinct_keys', count(*) FROM (SELECT DISTINCT customer_id, source, comments FROM reviews)
UNION ALL SELECT 'duplicates', 'difference', (SELECT count(*) FROM reviews)
  - (SELECT count(*) FROM (SELECT DISTINCT customer_id, source, comments FROM reviews))
UNION ALL SELECT 'ratings', coalesce(CAST(rating AS VARCHAR), 'NULL'), count(*) FROM reviews GROUP BY rating
UNION ALL SELECT 'rating_labels', {_label_sql('rating')}, count(*) FROM reviews GROUP BY 2
"""


def _breach(df: DataFrame, table: str, rule: str, key: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col(key).cast("bigint").alias("key"))


# Declared maximum lengths (characters) of the text columns.
MAX_LENGTHS = {
    "customers": {"name": 100, "email": 150, "region": 50},
    "products": {"name": 150, "category": 100},
    "reviews": {"source": 50},
}
ID_COLUMNS = {"customers": "customer_id", "products": "product_id", "reviews": "review_id"}


def check_constraints(customers: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every breach of the declared constraints as (table_name, rule, key)."""
    tables = {"customers": customers, "products": products, "reviews": reviews}
    parts = [
        _breach(customers.where(F.col("name").isNull() | F.col("email").isNull()),
                "customers", "not_null", "customer_id"),
        _breach(products.where(F.col("name").isNull()), "products", "not_null", "product_id"),
        _breach(reviews.where(F.col("customer_id").isNull()), "reviews", "not_null", "review_id"),
    ]
    for table, limits in MAX_LENGTHS.items():
        cond = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in limits.items()])
        parts.append(_breach(tables[table].where(cond), table, "too_long", ID_COLUMNS[table]))
    for table, df in tables.items():
        idc = ID_COLUMNS[table]
        dup = df.groupBy(idc).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(_breach(dup, table, "duplicate_key", idc))
    emails = customers.select("customer_id", fold("email").alias("_e"))
    shared = emails.groupBy("_e").agg(F.count(F.lit(1)).alias("_n")).where(
        (F.col("_n") > 1) & F.col("_e").isNotNull())
    parts.append(_breach(emails.join(shared, "_e", "left_semi"), "customers", "duplicate_email",
                         "customer_id"))
    parts.append(_breach(reviews.where((F.col("rating") < 1) | (F.col("rating") > 5)), "reviews",
                         "rating_range", "review_id"))
    parts.append(_breach(orphan_rows(reviews, customers), "reviews", "unknown_customer", "review_id"))
    parts.append(_breach(
        reviews.where(F.col("product_id").isNotNull()).join(products.select("product_id"), "product_id",
                                                            "left_anti"),
        "reviews", "unknown_product", "review_id"))
    return _union(parts).distinct().orderBy("table_name", "rule", "key")


CHECK_CONSTRAINTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, 'not_null' AS rule, customer_id AS key FROM customers
    WHERE name IS NULL OR email IS NULL
  UNION ALL SELECT 'products', 'not_null', product_id FROM products WHERE name IS NULL
  UNION ALL SELECT 'reviews', 'not_null', review_id FROM reviews WHERE customer_id IS NULL
  UNION ALL SELECT 'customers', 'too_long', customer_id FROM customers
    WHERE length(name) > 100 OR length(email) > 150 OR length(region) > 50
  UNION ALL SELECT 'products', 'too_long', product_id FROM products
    WHERE length(name) > 150 OR length(category) > 100
  UNION ALL SELECT 'reviews', 'too_long', review_id FROM reviews WHERE length(source) > 50
  UNION ALL SELECT 'customers', 'duplicate_key', customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'products', 'duplicate_key', product_id FROM products GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'reviews', 'duplicate_key', review_id FROM reviews GROUP BY review_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', 'duplicate_email', customer_id FROM customers
    WHERE {S.fold('email')} IN (SELECT {S.fold('email')} FROM customers WHERE email IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'reviews', 'rating_range', review_id FROM reviews WHERE rating < 1 OR rating > 5
  UNION ALL SELECT 'reviews', 'unknown_customer', review_id FROM reviews r
    WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
  UNION ALL SELECT 'reviews', 'unknown_product', review_id FROM reviews r
    WHERE r.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
) t ORDER BY 1, 2, 3
"""

SCORECARD_METRICS = [
    "total_reviews", "orphaned_reviews", "invalid_ratings", "null_ratings", "null_dates", "null_products",
    "unknown_products", "null_comments", "blank_comments", "duplicate_keys", "customers_without_region",
    "customers_without_reviews", "products_without_reviews",
]


def data_quality_scorecard(customers: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row combining every audit count of the store.

    Review-level counts, orphans and unknown products included, come from one
    aggregate over reviews left-joined to the distinct customer and product
    keys; customer- and product-level counts from one pass each."""
    r = F.col("rating")
    cust_keys = customers.select(F.col("customer_id").alias("_cid")).distinct().withColumn("_has_c", F.lit(True))
    prod_keys = products.select(F.col("product_id").alias("_pid")).distinct().withColumn("_has_p", F.lit(True))
    flagged = (reviews.join(cust_keys, reviews["customer_id"] == cust_keys["_cid"], "left")
               .join(prod_keys, F.col("product_id") == prod_keys["_pid"], "left"))
    review_counts = flagged.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count(F.when(F.col("_has_c").isNull(), 1)).alias("orphaned_reviews"),
        F.count(F.when((r < 1) | (r > 5), 1)).alias("invalid_ratings"),
        F.count(F.when(r.isNull(), 1)).alias("null_ratings"),
        F.count(F.when(F.col("review_date").isNull(), 1)).alias("null_dates"),
        F.count(F.when(F.col("product_id").isNull(), 1)).alias("null_products"),
        F.count(F.when(F.col("product_id").isNotNull() & F.col("_has_p").isNull(), 1)).alias("unknown_products"),
        F.count(F.when(F.col("comments").isNull(), 1)).alias("null_comments"),
        F.count(F.when(strip("comments") == "", 1)).alias("blank_comments"))
    review_rows = review_counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
        for m in review_counts.columns])).alias("x")).select("x.metric", "x.value")
    keys = _key_counts(reviews).agg((F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("v"))
    reviewed_customers = reviews.select("customer_id").distinct()
    reviewed_products = reviews.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    rows = _union([
        review_rows,
        _metric(keys, "duplicate_keys", F.first("v")),
        _metric(customers, "customers_without_region",
                F.count(F.when(F.col("region").isNull() | (F.col("region") == ""), 1))),
        _metric(customers.join(reviewed_customers, "customer_id", "left_anti"),
                "customers_without_reviews", F.count(F.lit(1))),
        _metric(products.join(reviewed_products, "product_id", "left_anti"),
                "products_without_reviews", F.count(F.lit(1))),
    ])
    wide = rows.groupBy().pivot("metric", SCORECARD_METRICS).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in SCORECARD_METRICS])


DATA_QUALITY_SCORECARD_SQL = f"""
SELECT
  CAST((SELECT count(*) FROM reviews) AS BIGINT) AS total_reviews,
  CAST((SELECT count(*) FROM reviews r WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)) AS BIGINT) AS orphaned_reviews,
  CAST((SELECT count(*) FROM reviews WHERE rating < 1 OR rating > 5) AS BIGINT) AS invalid_ratings,
  CAST((SELECT count(*) FROM reviews WHERE rating IS NULL) AS BIGINT) AS null_ratings,
  CAST((SELECT count(*) FROM reviews WHERE review_date IS NULL) AS BIGINT) AS null_dates,
  CAST((SELECT count(*) FROM reviews WHERE product_id IS NULL) AS BIGINT) AS null_products,
  CAST((SELECT count(*) FROM reviews r WHERE r.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)) AS BIGINT) AS unknown_products,
  CAST((SELECT count(*) FROM reviews WHERE comments IS NULL) AS BIGINT) AS null_comments,
  CAST((SELECT count(*) FROM reviews WHERE {S.strip('comments')} = '') AS BIGINT) AS blank_comments,
  CAST((SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, {S.fold('source')}, {S.fold('comments')} FROM reviews)) AS BIGINT) AS duplicate_keys,
  CAST((SELECT count(*) FROM customers WHERE region IS NULL OR region = '') AS BIGINT) AS customers_without_region,
  CAST((SELECT count(*) FROM customers c WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.customer_id = c.customer_id)) AS BIGINT) AS customers_without_reviews,
  CAST((SELECT count(*) FROM products p WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.product_id = p.product_id)) AS BIGINT) AS products_without_reviews
"""


def duplicate_review_groups(reviews: DataFrame) -> DataFrame:
    """Every group of reviews sharing the loader's duplicate key
    (customer_id, source, stripped comment; case- and accent-insensitive,
    NULL equal to NULL), with the first-wins survivor and all ids."""
    keyed = reviews.select("review_id", "customer_id", "source", strip("comments").alias("_c"))
    groups = keyed.groupBy("customer_id", fold("source").alias("_sk"), fold("_c").alias("_ck")).agg(
        F.min("source").alias("source"), F.min("_c").alias("comments"),
        F.count(F.lit(1)).alias("review_count"), F.min("review_id").alias("kept_review_id"),
        F.array_sort(F.collect_list("review_id")).alias("review_ids"))
    return groups.where(F.col("review_count") >= 2).select(
        "kept_review_id", "customer_id", "source", "comments", "review_count", "review_ids").orderBy(
        "kept_review_id")


DUPLICATE_REVIEW_GROUPS_SQL = f"""
SELECT min(review_id) AS kept_review_id, customer_id, min(source) AS source, min({S.strip('comments')}) AS comments,
       CAST(count(*) AS BIGINT) AS review_count, list_sort(list(review_id)) AS review_ids
FROM reviews
GROUP BY customer_id, {S.fold('source')}, {S.fold(S.strip('comments'))}
HAVING count(*) >= 2
ORDER BY kept_review_id
"""


def cross_source_duplicates(reviews: DataFrame) -> DataFrame:
    """Comments one customer sent through two or more sources.

    Within each (customer, comment) group, sources are grouped ignoring case
    and accents, and each source group is labelled by its smallest member
    among the group's reviews."""
    base = (reviews.where(F.col("source").isNotNull())
            .select("customer_id", "source", strip("comments").alias("_c"))
            .where(F.col("_c") != "")
            .withColumn("_sk", fold("source")).withColumn("_ck", fold("_c")))
    per_source = base.groupBy("customer_id", "_ck", "_sk").agg(
        F.min("source").alias("_label"), F.min("_c").alias("_cmin"), F.count(F.lit(1)).alias("_n"))
    groups = per_source.groupBy("customer_id", "_ck").agg(
        F.min("_cmin").alias("comments"), F.array_sort(F.collect_list("_label")).alias("sources"),
        F.sum("_n").cast("bigint").alias("review_count"), F.count(F.lit(1)).alias("_k"))
    return groups.where(F.col("_k") >= 2).select(
        "customer_id", "comments", "sources", "review_count").orderBy("customer_id", "comments")


CROSS_SOURCE_DUPLICATES_SQL = f"""
WITH b AS (SELECT customer_id, source, {S.strip('comments')} AS c, {S.fold('source')} AS sk,
                  {S.fold(S.strip('comments'))} AS ck
           FROM reviews WHERE source IS NOT NULL AND {S.strip('comments')} <> ''),
ps AS (SELECT customer_id, ck, sk, min(source) AS label, min(c) AS cmin, count(*) AS n FROM b GROUP BY 1, 2, 3)
SELECT customer_id, min(cmin) AS comments, list_sort(list(label)) AS sources, CAST(sum(n) AS BIGINT) AS review_count
FROM ps GROUP BY customer_id, ck HAVING count(*) >= 2
ORDER BY 1, 2
"""


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """How many rejected records or files each reason accounts for, per feed
    and level.  Reasons that quote the offending value are counted by kind
    (the value and any customer number left out, so every "rating out of
    range" counts together); reasons naming a missing field keep the name."""
    reason = F.col("reason")
    names_field = reason.startswith("empty field") | reason.startswith("missing/empty key")
    kind = F.when(names_field, reason).otherwise(
        F.trim(F.regexp_replace(F.regexp_replace(reason, r"(?s)'.*$", ""), r"\b\d+\b", "N")))
    reasons = rejects.select("source", "level", F.explode("errors").alias("reason"))
    return (reasons.groupBy("source", "level", kind.alias("reason"))
            .agg(F.count(F.lit(1)).alias("records"))
            .orderBy("source", F.col("records").desc(), "reason"))
