"""Repair of stored reviews: bring them back under the rules that a schema would
enforce on write, and drop repeats.

Removed rows are not lost: they come back as a table of their own with the
reason, so a repair can be checked or undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import sql as S
from reviewlake.functions.text import strip
from reviewlake.operators.cleaning import REVIEW_COLUMNS, clamp_ratings
from reviewlake.operators.integrate import review_key

UNKNOWN_CUSTOMER = "unknown_customer"
REPEATED = "repeated_review"


def flag_reviews(reviews: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every review as the repair leaves it, with the `reason` for its removal
    (NULL: it stays).

    A review whose customer does not exist goes.  Of reviews with one customer,
    source and stripped comment (ignoring case and accents, NULL sources equal)
    the one with the smallest id stays; a missing or blank comment repeats
    nothing.  Products that do not exist become NULL and ratings are clamped
    to 1 to 5.  Repeats are found by an aggregate per key, of which only keys
    held by several reviews are joined back."""
    keyed = reviews.select(*REVIEW_COLUMNS, *review_key(F.col("customer_id"), F.col("source"), F.col("comments")))
    repeated = (keyed.where(strip("comments") != "").groupBy("_kc", "_ks", "_kt")
                .agg(F.min("review_id").alias("_first"), F.max("review_id").alias("_last"))
                .where(F.col("_first") < F.col("_last")).drop("_last").toDF("_c", "_s", "_t", "_first"))
    known = customers.select(F.col("customer_id").alias("_cid")).distinct()
    sold = products.select(F.col("product_id").alias("_pid")).distinct()
    same = (F.col("_kc") == F.col("_c")) & F.col("_ks").eqNullSafe(F.col("_s")) & (F.col("_kt") == F.col("_t"))
    flagged = (keyed.join(repeated, same, "left").join(known, F.col("customer_id") == F.col("_cid"), "left")
               .join(sold, F.col("product_id") == F.col("_pid"), "left"))
    reason = F.when(F.col("_cid").isNull(), UNKNOWN_CUSTOMER).when(F.col("review_id") > F.col("_first"), REPEATED)
    return clamp_ratings(flagged.withColumn("reason", reason).withColumn("product_id", F.col("_pid"))).select(
        *REVIEW_COLUMNS, "reason")


REPAIRED_REVIEWS_SQL = f"""
WITH k AS (SELECT *, {S.fold('source')} AS ks, {S.fold(S.strip('comments'))} AS kt FROM reviews),
first AS (SELECT customer_id AS c, ks AS s, kt AS t, min(review_id) AS kept FROM k WHERE kt <> '' GROUP BY ALL)
SELECT review_id, customer_id,
       CASE WHEN product_id IN (SELECT product_id FROM products) THEN product_id END AS product_id,
       CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END AS rating, comments, review_date, source
FROM k LEFT JOIN first ON customer_id = c AND ks IS NOT DISTINCT FROM s AND kt = t
WHERE customer_id IN (SELECT customer_id FROM customers) AND coalesce(review_id = kept, true)
"""
