"""Rating, complaint, sentiment, region and trend reports.

Shared rules:

* ``n`` counts reviews; ``avg`` is the mean of non-NULL ratings rounded half
  up to 2 places from the exact mean (`ratings.mean_2dp`), NULL when a group
  has no rating.
* positive, neutral and negative count ratings >= 4, = 3 and <= 2; a NULL
  rating is in none of them, while the sentiment label calls it Negative.
* keyword tests are literal substrings of the lower-cased comment.
* regions, categories and sources group ignoring case and accents, labelled
  by the group's smallest member in code-point order.

Scale: every report that ends at a dimension (product, customer, region,
category) first aggregates reviews by the dimension key, so the large table
is reduced map-side before any join, and a hot key (one product holding a
tenth of all reviews) costs one partial-aggregate row per task.  Joins are
left to adaptive execution, which broadcasts a side only when its measured
size is under `spark.sql.autoBroadcastJoinThreshold` and otherwise uses a
sort-merge join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import sql as S
from reviewlake.functions.ratings import count_when, mean_1dp, mean_2dp, pct_1dp, sentiment, sum_when
from reviewlake.functions.text import (
    AVERAGE_LABEL,
    COMPLAINT_KEYWORDS,
    COMPLAINT_ORDER,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    TOPIC_WORDS,
    complaint_type,
    fold,
    mentions,
    mentions_any,
)

# --------------------------------------------------------------------------
# shared aggregates


def rating_aggs(rating: str = "rating") -> list[Column]:
    """Aggregates every rating report needs: count, sum, rated count, splits."""
    r = F.col(rating)
    return [
        F.count("review_id").alias("_n"),
        F.sum(r).cast("bigint").alias("_s"),
        F.count(r).alias("_m"),
        count_when(r >= 4).alias("_pos"),
        count_when(r == 3).alias("_neu"),
        count_when(r <= 2).alias("_neg"),
    ]


def rollup_rating_aggs() -> list[Column]:
    """Re-aggregate partial `rating_aggs` columns (sums of the parts)."""
    return [F.sum(c).cast("bigint").alias(c) for c in ("_n", "_s", "_m", "_pos", "_neu", "_neg")]


def product_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per product_id (non-NULL): review count, rating sum, rated count, splits,
    best and worst rating."""
    return reviews.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        *rating_aggs(), F.max("rating").alias("_max"), F.min("rating").alias("_min"))


def customer_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per customer_id: review count, rating sum, rated count, splits."""
    return reviews.groupBy("customer_id").agg(*rating_aggs())


def _avg() -> Column:
    return mean_2dp("_s", "_m").alias("avg_rating")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def fold_rollup(df: DataFrame, label: str, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Second level of a folded grouping.

    `df` holds one row per (keys, raw label), already aggregated with a hash
    aggregate, so it is small when the label has few distinct values.  This
    groups it by (keys, label ignoring case and accents), labels each group
    by its smallest raw member and combines the partial measures with `aggs`.
    The smallest-member label needs a sort-based aggregate, which is why it
    only ever runs on the reduced rows."""
    return df.groupBy(*keys, fold(label).alias("_fk")).agg(F.min(label).alias(label), *aggs).drop("_fk")


# --------------------------------------------------------------------------
# product reports


def top_products(reviews: DataFrame, products: DataFrame, k: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The k best-rated reviewed products (ties: more reviews, then lower id).
    `stats` are the reviews' `product_rating_stats`, if at hand."""
    stats = stats or product_rating_stats(reviews)
    joined = stats.join(products, "product_id", "inner")
    out = joined.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        "price",
        F.col("_n").alias("total_reviews"),
        _avg(),
        F.col("_pos").alias("positive_count"),
        F.col("_neg").alias("negative_count"),
    )
    return out.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("total_reviews").desc(),
                       F.col("product_id").asc()).limit(k)


_PRODUCT_STATS_SQL = """
    SELECT product_id, count(review_id) AS n, sum(rating) AS s, count(rating) AS m,
           count(*) FILTER (WHERE rating >= 4) AS pos,
           count(*) FILTER (WHERE rating = 3) AS neu,
           count(*) FILTER (WHERE rating <= 2) AS neg
    FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id"""

TOP_PRODUCTS_SQL = f"""
WITH s AS ({_PRODUCT_STATS_SQL})
SELECT p.product_id, p.name AS product_name, p.category, p.price,
       CAST(s.n AS BIGINT) AS total_reviews, {S.mean_2dp('s.s', 's.m')} AS avg_rating,
       CAST(s.pos AS BIGINT) AS positive_count, CAST(s.neg AS BIGINT) AS negative_count
FROM s JOIN products p ON p.product_id = s.product_id
ORDER BY avg_rating DESC NULLS LAST, total_reviews DESC, p.product_id
LIMIT 10
"""


def product_sentiment(reviews: DataFrame, products: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Every product, reviewed or not, with its sentiment split and average.
    `stats` are the reviews' `product_rating_stats`, if at hand."""
    stats = stats or product_rating_stats(reviews)
    joined = products.join(stats, "product_id", "left")
    out = joined.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        _zero("_pos").alias("positive"),
        _zero("_neu").alias("neutral"),
        _zero("_neg").alias("negative"),
        _zero("_n").alias("total_reviews"),
        _avg(),
    )
    return out.orderBy(F.col("avg_rating").desc_nulls_last(), "product_id").drop("product_id")


PRODUCT_SENTIMENT_SQL = f"""
WITH s AS ({_PRODUCT_STATS_SQL})
SELECT p.name AS product_name, p.category,
       CAST(coalesce(s.pos, 0) AS BIGINT) AS positive, CAST(coalesce(s.neu, 0) AS BIGINT) AS neutral,
       CAST(coalesce(s.neg, 0) AS BIGINT) AS negative, CAST(coalesce(s.n, 0) AS BIGINT) AS total_reviews,
       {S.mean_2dp('s.s', 's.m')} AS avg_rating
FROM products p LEFT JOIN s ON p.product_id = s.product_id
ORDER BY avg_rating DESC NULLS LAST
"""


def product_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every product, reviewed or not, with count, average and pos/neg counts."""
    stats = product_rating_stats(reviews)
    joined = products.join(stats, "product_id", "left")
    out = joined.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        _zero("_n").alias("total_reviews"),
        _avg(),
        _zero("_pos").alias("positive_reviews"),
        _zero("_neg").alias("negative_reviews"),
    )
    return out.orderBy(F.col("avg_rating").desc_nulls_last(), "product_id").drop("product_id")


PRODUCT_RATINGS_SQL = f"""
WITH s AS ({_PRODUCT_STATS_SQL})
SELECT p.name AS product_name, p.category, CAST(coalesce(s.n, 0) AS BIGINT) AS total_reviews,
       {S.mean_2dp('s.s', 's.m')} AS avg_rating,
       CAST(coalesce(s.pos, 0) AS BIGINT) AS positive_reviews,
       CAST(coalesce(s.neg, 0) AS BIGINT) AS negative_reviews
FROM products p LEFT JOIN s ON p.product_id = s.product_id
ORDER BY avg_rating DESC NULLS LAST
"""


def top_performing_products(reviews: DataFrame, products: DataFrame, min_avg: float = 4) -> DataFrame:
    """All reviewed products whose rounded average reaches `min_avg`."""
    stats = product_rating_stats(reviews)
    joined = stats.join(products, "product_id", "inner")
    out = joined.select("product_id", "name", "category", _avg(),
                        F.col("_n").alias("review_count"))
    return out.where(F.col("avg_rating") >= F.lit(float(min_avg))).orderBy(
        F.col("avg_rating").desc(), "product_id")


TOP_PERFORMING_PRODUCTS_SQL = f"""
WITH s AS ({_PRODUCT_STATS_SQL})
SELECT * FROM (
  SELECT p.product_id, p.name, p.category, {S.mean_2dp('s.s', 's.m')} AS avg_rating,
         CAST(s.n AS BIGINT) AS review_count
  FROM s JOIN products p ON p.product_id = s.product_id) t
WHERE avg_rating >= 4
ORDER BY avg_rating DESC, product_id
"""


def top_products_per_category(reviews: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The n best-rated products of each category (ties: more reviews, lower id).

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so each task sends at most n rows per category.
    """
    stats = product_rating_stats(reviews).where(F.col("_m") > 0)
    joined = stats.join(products, "product_id", "inner").withColumn("_ck", fold("category"))
    ranked = joined.select(
        "_ck", "category", "product_id", F.col("name").alias("product_name"), _avg(),
        F.col("_n").alias("total_reviews"),
    )
    w = Window.partitionBy("_ck").orderBy(F.col("avg_rating").desc(), F.col("total_reviews").desc(),
                                          F.col("product_id").asc())
    top = ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    labels = joined.groupBy("_ck").agg(F.min("category").alias("_label"))
    out = top.join(labels, top["_ck"].eqNullSafe(labels["_ck"]), "inner").select(
        F.col("_label").alias("category"), F.col("rank").cast("int"), "product_id", "product_name",
        "avg_rating", "total_reviews")
    return out.orderBy(F.col("category").asc_nulls_first(), "rank")


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH s AS ({_PRODUCT_STATS_SQL}),
j AS (SELECT p.product_id, p.name, p.category, {S.fold('p.category')} AS ck,
             {S.mean_2dp('s.s', 's.m')} AS avg_rating, CAST(s.n AS BIGINT) AS total_reviews
      FROM s JOIN products p ON p.product_id = s.product_id WHERE s.m > 0),
l AS (SELECT ck, min(category) AS label FROM j GROUP BY ck),
r AS (SELECT *, row_number() OVER (PARTITION BY ck ORDER BY avg_rating DESC, total_reviews DESC,
                                   product_id) AS rk FROM j)
SELECT l.label AS category, CAST(r.rk AS INTEGER) AS rank, r.product_id, r.name AS product_name,
       r.avg_rating, r.total_reviews
FROM r JOIN l ON r.ck IS NOT DISTINCT FROM l.ck
WHERE r.rk <= 3
ORDER BY category NULLS FIRST, rank
"""


def product_scorecard(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product: volume, average, sentiment split, complaints, dates."""
    ct = complaint_type("comments")
    r = reviews.where(F.col("product_id").isNotNull()).withColumn("_ct", ct)
    type_counts = [count_when(F.col("_ct") == (AVERAGE_LABEL if w == "average" else w)).alias(f"_c{i}")
                   for i, w in enumerate(COMPLAINT_ORDER)]
    stats = r.groupBy("product_id").agg(
        *rating_aggs(),
        F.count("_ct").alias("_cr"),
        *type_counts,
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
    # Most common type; ties go to the earlier type, so order by (count, -position).
    best = F.greatest(*[
        F.struct(F.col(f"_c{i}").alias("n"), F.lit(-i).alias("o"),
                 F.lit(AVERAGE_LABEL if w == "average" else w).alias("t"))
        for i, w in enumerate(COMPLAINT_ORDER)])
    stats = stats.withColumn("top_complaint", F.when(F.col("_cr") > 0, best["t"]))
    joined = products.join(stats, "product_id", "left")
    out = joined.select(
        "product_id", F.col("name").alias("product_name"), "category",
        _zero("_n").alias("total_reviews"), _avg(),
        _zero("_pos").alias("positive"), _zero("_neu").alias("neutral"), _zero("_neg").alias("negative"),
        _zero("_cr").alias("complaint_reviews"), "top_complaint",
        "first_review_date", "last_review_date",
    )
    return out.orderBy("product_id")


def _scorecard_sql() -> str:
    ct = S.complaint_type("comments")
    labels = [AVERAGE_LABEL if w == "average" else w for w in COMPLAINT_ORDER]
    counts = ", ".join(f"count(*) FILTER (WHERE ct = '{lab}') AS c{i}" for i, lab in enumerate(labels))
    # arg_max over (count, -position) pairs encoded as a sortable number
    picks = " ".join(
        f"WHEN c{i} = greatest({', '.join(f'c{j}' for j in range(len(labels)))}) THEN '{lab}'"
        for i, lab in enumerate(labels))
    return f"""
WITH r AS (SELECT *, {ct} AS ct FROM reviews WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(review_id) AS n, sum(rating) AS s, count(rating) AS m,
             count(*) FILTER (WHERE rating >= 4) AS pos, count(*) FILTER (WHERE rating = 3) AS neu,
             count(*) FILTER (WHERE rating <= 2) AS neg, count(ct) AS cr, {counts},
             min(review_date) AS first_review_date, max(review_date) AS last_review_date
      FROM r GROUP BY product_id)
SELECT p.product_id, p.name AS product_name, p.category,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_reviews, {S.mean_2dp('s.s', 's.m')} AS avg_rating,
       CAST(coalesce(s.pos, 0) AS BIGINT) AS positive, CAST(coalesce(s.neu, 0) AS BIGINT) AS neutral,
       CAST(coalesce(s.neg, 0) AS BIGINT) AS negative, CAST(coalesce(s.cr, 0) AS BIGINT) AS complaint_reviews,
       CASE WHEN coalesce(s.cr, 0) = 0 THEN NULL {picks} END AS top_complaint,
       s.first_review_date, s.last_review_date
FROM products p LEFT JOIN s ON p.product_id = s.product_id
ORDER BY p.product_id
"""


PRODUCT_SCORECARD_SQL = _scorecard_sql()


def product_monthly_rating_change(reviews: DataFrame) -> DataFrame:
    """Per product and month: average rating and its change from the previous
    reviewed month of that product.  The window runs over the aggregated
    (product, month) rows, at most one per month per product."""
    monthly = (reviews.where(F.col("product_id").isNotNull() & F.col("review_date").isNotNull())
               .withColumn("month", F.date_format("review_date", "yyyy-MM"))
               .groupBy("product_id", "month").agg(*rating_aggs())
               .select("product_id", "month", F.col("_n").alias("review_count"), _avg()))
    w = Window.partitionBy("product_id").orderBy("month")
    out = (monthly.withColumn("prev_month", F.lag("month").over(w))
           .withColumn("prev_avg_rating", F.lag("avg_rating").over(w))
           .withColumn("change", F.round(F.col("avg_rating") - F.col("prev_avg_rating"), 2)))
    return out.orderBy("product_id", "month")


PRODUCT_MONTHLY_RATING_CHANGE_SQL = f"""
WITH m AS (
  SELECT product_id, strftime(review_date, '%Y-%m') AS month, CAST(count(review_id) AS BIGINT) AS review_count,
         {S.mean_2dp('sum(rating)', 'count(rating)')} AS avg_rating
  FROM reviews WHERE product_id IS NOT NULL AND review_date IS NOT NULL GROUP BY 1, 2)
SELECT product_id, month, review_count, avg_rating,
       lag(month) OVER w AS prev_month, lag(avg_rating) OVER w AS prev_avg_rating,
       round(avg_rating - lag(avg_rating) OVER w, 2) AS change
FROM m WINDOW w AS (PARTITION BY product_id ORDER BY month)
ORDER BY product_id, month
"""


# --------------------------------------------------------------------------
# complaint reports


def complaint_keyword_counts(reviews: DataFrame) -> DataFrame:
    """One row: reviews mentioning each complaint word, and all reviews."""
    c = F.col("comments")
    cols = [sum_when(mentions(c, w)).alias(w) for w in COMPLAINT_KEYWORDS]
    cols.append(sum_when(mentions(c, "average")).alias("average_mentions"))
    cols.append(F.count(F.lit(1)).alias("total_reviews"))
    return reviews.agg(*cols)


def _sum_has(word: str, alias: str) -> str:
    return f"CAST(sum(CASE WHEN {S.has('comments', word)} THEN 1 ELSE 0 END) AS BIGINT) AS {alias}"


COMPLAINT_KEYWORD_COUNTS_SQL = (
    "SELECT " + ", ".join([_sum_has(w, w) for w in COMPLAINT_KEYWORDS]
                          + [_sum_has("average", "average_mentions"),
                             "CAST(count(*) AS BIGINT) AS total_reviews"])
    + " FROM reviews")


def complaints_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: reviews mentioning each of six keywords, and any of them.

    Keyword hits are counted per product first, so only one row per product
    crosses the join and the category regrouping."""
    c = F.col("comments")
    per_product = reviews.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        *[count_when(mentions(c, w)).alias(w) for w in COMPLAINT_KEYWORDS],
        count_when(mentions_any(c, COMPLAINT_KEYWORDS)).alias("total_complaint_mentions"),
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    metrics = ["total_reviews", *COMPLAINT_KEYWORDS, "total_complaint_mentions"]
    per_value = joined.groupBy("category").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
    out = fold_rollup(per_value, "category", [], [F.sum(m).cast("bigint").alias(m) for m in metrics])
    return out.orderBy(F.col("total_complaint_mentions").desc(), F.col("category").asc_nulls_first())


COMPLAINTS_BY_CATEGORY_SQL = (
    "SELECT min(p.category) AS category, CAST(count(*) AS BIGINT) AS total_reviews, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {S.has('r.comments', w)}) AS BIGINT) AS {w}"
                for w in COMPLAINT_KEYWORDS)
    + ", CAST(count(*) FILTER (WHERE "
    + " OR ".join(S.has("r.comments", w) for w in COMPLAINT_KEYWORDS)
    + ")  AS BIGINT) AS total_complaint_mentions"
    + f" FROM reviews r JOIN products p ON r.product_id = p.product_id GROUP BY {S.fold('p.category')}"
    + " ORDER BY total_complaint_mentions DESC")


def complaint_reviews(reviews: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every review mentioning a complaint word, with customer, product and type."""
    r = reviews.where(mentions_any("comments", COMPLAINT_ORDER))
    c = customers.select("customer_id", F.col("name").alias("customer_name"), "region")
    p = products.select("product_id", F.col("name").alias("product_name"), "category")
    out = r.join(c, "customer_id", "inner").join(p, "product_id", "left").select(
        "review_id", "customer_name", "region", "product_name", "category", "rating", "comments",
        "source", "review_date", complaint_type("comments").alias("complaint_type"))
    return out.orderBy(F.col("rating").asc_nulls_first(), F.col("review_date").desc_nulls_last(),
                       "review_id")


COMPLAINT_REVIEWS_SQL = f"""
SELECT r.review_id, c.name AS customer_name, c.region, p.name AS product_name, p.category,
       r.rating, r.comments, r.source, r.review_date, {S.complaint_type('r.comments')} AS complaint_type
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
LEFT JOIN products p ON r.product_id = p.product_id
WHERE {' OR '.join(S.has('r.comments', w) for w in COMPLAINT_ORDER)}
ORDER BY r.rating ASC NULLS FIRST, r.review_date DESC NULLS LAST, r.review_id
"""


def complaint_type_monthly(reviews: DataFrame) -> DataFrame:
    """Monthly volume and average rating by first complaint type."""
    r = (reviews.where(F.col("review_date").isNotNull())
         .withColumn("complaint_type", complaint_type("comments"))
         .where(F.col("complaint_type").isNotNull())
         .withColumn("month", F.date_format("review_date", "yyyy-MM")))
    out = r.groupBy("month", "complaint_type").agg(*rating_aggs()).select(
        "month", "complaint_type", F.col("_n").alias("review_count"), _avg())
    return out.orderBy("month", "complaint_type")


COMPLAINT_TYPE_MONTHLY_SQL = f"""
SELECT strftime(review_date, '%Y-%m') AS month, {S.complaint_type('comments')} AS complaint_type,
       CAST(count(review_id) AS BIGINT) AS review_count,
       {S.mean_2dp('sum(rating)', 'count(rating)')} AS avg_rating
FROM reviews
WHERE review_date IS NOT NULL AND {S.complaint_type('comments')} IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def topic_keyword_counts(reviews: DataFrame) -> DataFrame:
    """One row: reviews mentioning delivery, quality, service, price, and the
    positive and negative keyword groups."""
    c = F.col("comments")
    return reviews.agg(
        *[sum_when(mentions(c, w)).alias(f"{w}_mentions") for w in TOPIC_WORDS],
        sum_when(mentions_any(c, POSITIVE_WORDS)).alias("positive_keyword_mentions"),
        sum_when(mentions_any(c, NEGATIVE_WORDS)).alias("negative_keyword_mentions"),
    )


TOPIC_KEYWORD_COUNTS_SQL = (
    "SELECT " + ", ".join(
        [_sum_has(w, f"{w}_mentions") for w in TOPIC_WORDS]
        + [f"CAST(sum(CASE WHEN {' OR '.join(S.has('comments', w) for w in POSITIVE_WORDS)} THEN 1 ELSE 0 END)"
           " AS BIGINT) AS positive_keyword_mentions",
           f"CAST(sum(CASE WHEN {' OR '.join(S.has('comments', w) for w in NEGATIVE_WORDS)} THEN 1 ELSE 0 END)"
           " AS BIGINT) AS negative_keyword_mentions"])
    + " FROM reviews")


# --------------------------------------------------------------------------
# sentiment reports


def review_sentiment(reviews: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every review with a customer, labelled from its rating alone."""
    c = customers.select("customer_id", F.col("name").alias("customer_name"), "region")
    p = products.select("product_id", F.col("name").alias("product_name"))
    out = reviews.join(c, "customer_id", "inner").join(p, "product_id", "left").select(
        "review_id", "customer_name", "region", "product_name", "rating", "comments", "source",
        sentiment("rating").alias("sentiment"))
    return out.orderBy(F.col("rating").desc_nulls_last(), "review_id")


REVIEW_SENTIMENT_SQL = f"""
SELECT r.review_id, c.name AS customer_name, c.region, p.name AS product_name, r.rating, r.comments,
       r.source, {S.sentiment('r.rating')} AS sentiment
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
LEFT JOIN products p ON r.product_id = p.product_id
ORDER BY r.rating DESC NULLS LAST, r.review_id
"""


def sentiment_summary(reviews: DataFrame) -> DataFrame:
    """Count and share of each sentiment label over all reviews."""
    counts = reviews.groupBy(sentiment("rating").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("review_count"))
    # The aggregate has at most three rows, so a global window over it is cheap.
    total = F.sum("review_count").over(Window.partitionBy(F.lit(0)))
    out = counts.select("sentiment", "review_count", pct_1dp("review_count", total).alias("percentage"))
    return out.orderBy(F.col("review_count").desc(), "sentiment")


SENTIMENT_SUMMARY_SQL = f"""
WITH g AS (SELECT {S.sentiment('rating')} AS sentiment, count(*) AS review_count FROM reviews GROUP BY 1)
SELECT sentiment, CAST(review_count AS BIGINT) AS review_count,
       {S.pct_1dp('review_count', '(SELECT count(*) FROM reviews)')} AS percentage
FROM g ORDER BY review_count DESC
"""


# --------------------------------------------------------------------------
# trends


def _trend_base(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("review_date").isNotNull())


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Per calendar month with reviews: volume, average, positive and negative."""
    out = (_trend_base(reviews).groupBy(F.date_format("review_date", "yyyy-MM").alias("month"))
           .agg(*rating_aggs())
           .select("month", F.col("_n").alias("review_count"), _avg(),
                   F.col("_pos").alias("positive_reviews"), F.col("_neg").alias("negative_reviews")))
    return out.orderBy("month")


MONTHLY_TREND_SQL = f"""
SELECT strftime(review_date, '%Y-%m') AS month, CAST(count(review_id) AS BIGINT) AS review_count,
       {S.mean_2dp('sum(rating)', 'count(rating)')} AS avg_rating,
       CAST(count(*) FILTER (WHERE rating >= 4) AS BIGINT) AS positive_reviews,
       CAST(count(*) FILTER (WHERE rating <= 2) AS BIGINT) AS negative_reviews
FROM reviews WHERE review_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def quarterly_trend(reviews: DataFrame) -> DataFrame:
    """Per calendar quarter with reviews: volume and average."""
    out = (_trend_base(reviews)
           .groupBy(F.year("review_date").alias("year"), F.quarter("review_date").alias("quarter"))
           .agg(*rating_aggs())
           .select(F.col("year").cast("int"), F.col("quarter").cast("int"),
                   F.format_string("Q%d-%04d", "quarter", "year").alias("period"),
                   F.col("_n").alias("review_count"), _avg()))
    return out.orderBy("year", "quarter")


QUARTERLY_TREND_SQL = f"""
SELECT CAST(year(review_date) AS INTEGER) AS year, CAST(quarter(review_date) AS INTEGER) AS quarter,
       'Q' || quarter(review_date) || '-' || lpad(CAST(year(review_date) AS VARCHAR), 4, '0') AS period,
       CAST(count(review_id) AS BIGINT) AS review_count,
       {S.mean_2dp('sum(rating)', 'count(rating)')} AS avg_rating
FROM reviews WHERE review_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def source_trend(reviews: DataFrame) -> DataFrame:
    """Per month and source (case- and accent-insensitive): volume and average."""
    per_value = (_trend_base(reviews)
                 .groupBy(F.date_format("review_date", "yyyy-MM").alias("month"), "source")
                 .agg(*rating_aggs()))
    out = fold_rollup(per_value, "source", ["month"], rollup_rating_aggs()).select(
        "month", "source", F.col("_n").alias("review_count"), _avg())
    return out.orderBy("month", F.col("source").asc_nulls_first())


SOURCE_TREND_SQL = f"""
SELECT strftime(review_date, '%Y-%m') AS month, min(source) AS source,
       CAST(count(review_id) AS BIGINT) AS review_count,
       {S.mean_2dp('sum(rating)', 'count(rating)')} AS avg_rating
FROM reviews WHERE review_date IS NOT NULL
GROUP BY strftime(review_date, '%Y-%m'), {S.fold('source')}
ORDER BY 1, 2 NULLS FIRST
"""


# --------------------------------------------------------------------------
# category and region reports


def category_satisfaction(reviews: DataFrame, products: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per category: count, average, max, min, satisfied reviews and rate.
    `stats` are the reviews' `product_rating_stats`, if at hand."""
    per_product = stats or product_rating_stats(reviews)
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    per_value = joined.groupBy("category").agg(*rollup_rating_aggs(), F.max("_max").alias("_max"),
                                               F.min("_min").alias("_min"))
    out = fold_rollup(per_value, "category", [], [*rollup_rating_aggs(), F.max("_max").alias("max_rating"),
                                                   F.min("_min").alias("min_rating")])
    out = out.select(
        "category", F.col("_n").alias("total_reviews"), _avg(),
        F.col("max_rating").cast("int"), F.col("min_rating").cast("int"),
        F.col("_pos").alias("satisfied_customers"),
        pct_1dp("_pos", "_n").alias("satisfaction_rate_pct"))
    return out.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("category").asc_nulls_first())


CATEGORY_SATISFACTION_SQL = f"""
SELECT min(p.category) AS category, CAST(count(*) AS BIGINT) AS total_reviews,
       {S.mean_2dp('sum(r.rating)', 'count(r.rating)')} AS avg_rating,
       max(r.rating) AS max_rating, min(r.rating) AS min_rating,
       CAST(count(*) FILTER (WHERE r.rating >= 4) AS BIGINT) AS satisfied_customers,
       {S.pct_1dp('count(*) FILTER (WHERE r.rating >= 4)', 'count(*)')} AS satisfaction_rate_pct
FROM reviews r JOIN products p ON r.product_id = p.product_id
GROUP BY {S.fold('p.category')}
ORDER BY avg_rating DESC NULLS LAST
"""


def _customers_with_stats(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers left-joined to their per-customer review aggregates."""
    return customers.join(customer_rating_stats(reviews), "customer_id", "left")


def region_engagement(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per region: customers (reviewed or not), reviews, average, positives."""
    joined = _customers_with_stats(reviews, customers)
    # customer_id is the customers key, so counting rows counts distinct customers.
    per_value = joined.groupBy("region").agg(F.count(F.lit(1)).alias("_c"), *rollup_rating_aggs())
    out = fold_rollup(per_value, "region", [], [F.sum("_c").cast("bigint").alias("unique_customers"),
                                                 *rollup_rating_aggs()])
    out = out.select("region", "unique_customers", _zero("_n").alias("total_reviews"), _avg(),
                     _zero("_pos").alias("positive_reviews"))
    return out.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("region").asc_nulls_first())


REGION_ENGAGEMENT_SQL = f"""
SELECT min(c.region) AS region, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS unique_customers,
       CAST(count(r.review_id) AS BIGINT) AS total_reviews,
       {S.mean_2dp('sum(r.rating)', 'count(r.rating)')} AS avg_rating,
       CAST(count(*) FILTER (WHERE r.rating >= 4) AS BIGINT) AS positive_reviews
FROM customers c LEFT JOIN reviews r ON c.customer_id = r.customer_id
GROUP BY {S.fold('c.region')}
ORDER BY avg_rating DESC NULLS LAST
"""


def region_review_counts(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per region, including regions whose customers never reviewed."""
    joined = _customers_with_stats(reviews, customers)
    per_value = joined.groupBy("region").agg(*rollup_rating_aggs())
    out = fold_rollup(per_value, "region", [], rollup_rating_aggs())
    out = out.select("region", _zero("_n").alias("total_reviews"), _avg())
    return out.orderBy(F.col("total_reviews").desc(), F.col("region").asc_nulls_first())


REGION_REVIEW_COUNTS_SQL = f"""
SELECT min(c.region) AS region, CAST(count(r.review_id) AS BIGINT) AS total_reviews,
       {S.mean_2dp('sum(r.rating)', 'count(r.rating)')} AS avg_rating
FROM customers c LEFT JOIN reviews r ON c.customer_id = r.customer_id
GROUP BY {S.fold('c.region')}
ORDER BY total_reviews DESC
"""


def region_sentiment_summary(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per region: count and share of each sentiment label among its reviews."""
    r = reviews.select("customer_id", sentiment("rating").alias("sentiment"))
    per_customer = r.groupBy("customer_id").agg(
        *[count_when(F.col("sentiment") == s).alias(s) for s in ("Positive", "Neutral", "Negative")])
    joined = per_customer.join(customers.select("customer_id", "region"), "customer_id", "inner")
    labels = ("Positive", "Neutral", "Negative")
    per_value = joined.groupBy("region").agg(*[F.sum(x).cast("bigint").alias(x) for x in labels])
    per_region = fold_rollup(per_value, "region", [], [F.sum(x).cast("bigint").alias(x) for x in labels])
    long = per_region.select(
        "region", (F.col("Positive") + F.col("Neutral") + F.col("Negative")).alias("_total"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("sentiment"), F.col(s).alias("review_count"))
                            for s in ("Positive", "Neutral", "Negative")])).alias("_x"))
    out = long.select("region", "_x.sentiment", "_x.review_count", "_total").where(
        F.col("review_count") > 0)
    out = out.select("region", "sentiment", "review_count",
                     pct_1dp("review_count", "_total").alias("percentage"))
    return out.orderBy(F.col("region").asc_nulls_first(), F.col("review_count").desc(), "sentiment")


REGION_SENTIMENT_SUMMARY_SQL = f"""
WITH j AS (SELECT {S.fold('c.region')} AS rk, c.region, {S.sentiment('r.rating')} AS sentiment
           FROM reviews r JOIN customers c ON r.customer_id = c.customer_id),
l AS (SELECT rk, min(region) AS label, count(*) AS total FROM j GROUP BY rk),
g AS (SELECT rk, sentiment, count(*) AS n FROM j GROUP BY rk, sentiment)
SELECT l.label AS region, g.sentiment, CAST(g.n AS BIGINT) AS review_count,
       {S.pct_1dp('g.n', 'l.total')} AS percentage
FROM g JOIN l ON g.rk IS NOT DISTINCT FROM l.rk
ORDER BY region NULLS FIRST, review_count DESC
"""


def region_category_satisfaction(reviews: DataFrame, customers: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """Average rating and satisfaction rate per (region, category) pair.

    Each output group is a pair of case- and accent-insensitive region and
    category groups.  A region group has the same label in all its pairs, its
    smallest member among the reviews counted here, and so has a category group.
    Reviews are aggregated per raw (region, category) first, so the labels are
    taken from few rows."""
    c = customers.select("customer_id", "region")
    p = products.select("product_id", "category")
    j = (reviews.select("customer_id", "product_id", "review_id", "rating")
         .join(c, "customer_id", "inner").join(p, "product_id", "inner"))
    per_value = j.groupBy("region", "category").agg(*rating_aggs())
    pairs = (per_value.groupBy(fold("region").alias("_rk"), fold("category").alias("_ck"))
             .agg(F.min("region").alias("region"), F.min("category").alias("category"), *rollup_rating_aggs()))
    region, category = (F.min(c).over(Window.partitionBy(k)).alias(c) for c, k in (("region", "_rk"), ("category", "_ck")))
    out = pairs.select(region, category, F.col("_n").alias("total_reviews"), _avg(),
                       pct_1dp("_pos", "_n").alias("satisfaction_rate_pct"))
    return out.orderBy(F.col("region").asc_nulls_first(), F.col("category").asc_nulls_first())


REGION_CATEGORY_SATISFACTION_SQL = f"""
WITH j AS (SELECT c.region, p.category, r.rating, {S.fold('c.region')} AS rk, {S.fold('p.category')} AS ck
           FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
           JOIN products p ON r.product_id = p.product_id),
rl AS (SELECT rk, min(region) AS label FROM j GROUP BY rk),
cl AS (SELECT ck, min(category) AS label FROM j GROUP BY ck)
SELECT rl.label AS region, cl.label AS category, CAST(count(*) AS BIGINT) AS total_reviews,
       {S.mean_2dp('sum(rating)', 'count(rating)')} AS avg_rating,
       {S.pct_1dp('count(*) FILTER (WHERE rating >= 4)', 'count(*)')} AS satisfaction_rate_pct
FROM j JOIN rl ON j.rk IS NOT DISTINCT FROM rl.rk JOIN cl ON j.ck IS NOT DISTINCT FROM cl.ck
GROUP BY rl.label, cl.label
ORDER BY region NULLS FIRST, category NULLS FIRST
"""


# --------------------------------------------------------------------------
# customer reports


def reviews_with_customers(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """All reviews with their customer's name and region, best and newest first."""
    c = customers.select("customer_id", F.col("name").alias("customer_name"), "region")
    out = reviews.join(c, "customer_id", "inner").select(
        "review_id", "customer_name", "region", "rating", "comments", "review_date", "source")
    return out.orderBy(F.col("rating").desc_nulls_last(), F.col("review_date").desc_nulls_last(),
                       "review_id")


REVIEWS_WITH_CUSTOMERS_SQL = """
SELECT r.review_id, c.name AS customer_name, c.region, r.rating, r.comments, r.review_date, r.source
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
ORDER BY r.rating DESC NULLS LAST, r.review_date DESC NULLS LAST, r.review_id
"""


def negative_reviews(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Reviews rated 2 or lower with the customer's name and email."""
    c = customers.select("customer_id", "name", "email")
    out = reviews.where(F.col("rating") <= 2).join(c, "customer_id", "inner")
    return out.orderBy("rating", "review_id").select("name", "email", "rating", "comments", "source")


NEGATIVE_REVIEWS_SQL = """
SELECT c.name, c.email, r.rating, r.comments, r.source
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
WHERE r.rating <= 2 ORDER BY r.rating
"""


def customer_feedback_profile(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per customer: volume, average, negatives, sources used, first and last dates."""
    per_customer = reviews.groupBy("customer_id").agg(
        *rating_aggs(),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"))
    joined = customers.join(per_customer, "customer_id", "left")
    out = joined.select(
        "customer_id", "name", "region", _zero("_n").alias("total_reviews"), _avg(),
        _zero("_neg").alias("negative_reviews"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        "first_review_date", "last_review_date")
    return out.orderBy("customer_id")


CUSTOMER_FEEDBACK_PROFILE_SQL = f"""
WITH s AS (SELECT customer_id, count(review_id) AS n, sum(rating) AS s, count(rating) AS m,
                  count(*) FILTER (WHERE rating <= 2) AS neg,
                  list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))) AS sources,
                  min(review_date) AS first_review_date, max(review_date) AS last_review_date
           FROM reviews GROUP BY customer_id)
SELECT c.customer_id, c.name, c.region, CAST(coalesce(s.n, 0) AS BIGINT) AS total_reviews,
       {S.mean_2dp('s.s', 's.m')} AS avg_rating, CAST(coalesce(s.neg, 0) AS BIGINT) AS negative_reviews,
       coalesce(s.sources, CAST([] AS VARCHAR[])) AS sources, s.first_review_date, s.last_review_date
FROM customers c LEFT JOIN s ON c.customer_id = s.customer_id
ORDER BY c.customer_id
"""


def repeat_complainers(customers: DataFrame, reviews: DataFrame, min_negative: int = 2) -> DataFrame:
    """Existing customers with at least `min_negative` reviews rated 2 or lower."""
    neg = (reviews.where(F.col("rating") <= 2).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("negative_reviews"),
                F.max("review_date").alias("last_negative_date"))
           .where(F.col("negative_reviews") >= min_negative))
    out = neg.join(customers.select("customer_id", "name", "email"), "customer_id", "inner")
    return out.select("customer_id", "name", "email", "negative_reviews",
                      "last_negative_date").orderBy(F.col("negative_reviews").desc(), "customer_id")


REPEAT_COMPLAINERS_SQL = """
SELECT c.customer_id, c.name, c.email, CAST(count(*) AS BIGINT) AS negative_reviews,
       max(r.review_date) AS last_negative_date
FROM reviews r JOIN customers c ON r.customer_id = c.customer_id
WHERE r.rating <= 2
GROUP BY c.customer_id, c.name, c.email
HAVING count(*) >= 2
ORDER BY negative_reviews DESC, c.customer_id
"""


def source_rating_gap(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: average rating of each feed source and the spread between
    the best and worst source, to spot channels that rate a product apart.

    Sources group ignoring case and accents, labelled by their smallest
    member; only products reviewed through at least two sources are kept.
    Reviews are aggregated per (product, raw source) before anything else."""
    per_value = (reviews.where(F.col("product_id").isNotNull() & F.col("source").isNotNull())
                 .groupBy("product_id", "source").agg(*rating_aggs()))
    labels = (per_value.groupBy("source").agg(F.count(F.lit(1)).alias("_k")).withColumn("_sk", fold("source"))
              .groupBy("_sk").agg(F.min("source").alias("_label")))
    per_source = (per_value.withColumn("_sk", fold("source")).groupBy("product_id", "_sk")
                  .agg(*rollup_rating_aggs()).join(labels, "_sk", "inner")
                  .where(F.col("_m") > 0)
                  .select("product_id", F.col("_label").alias("source"), F.col("_n").alias("n"), _avg()))
    gaps = per_source.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sources"),
        F.sum("n").cast("bigint").alias("total_reviews"),
        F.max("avg_rating").alias("best_avg"), F.min("avg_rating").alias("worst_avg"),
        F.max_by("source", F.struct("avg_rating", F.col("source"))).alias("best_source"),
        F.min_by("source", F.struct("avg_rating", F.col("source"))).alias("worst_source"))
    out = gaps.where(F.col("sources") >= 2).join(products.select("product_id", F.col("name").alias("product_name")),
                                                 "product_id", "left")
    return out.select("product_id", "product_name", F.col("sources").cast("bigint"), "total_reviews",
                      "best_source", "best_avg", "worst_source", "worst_avg",
                      F.round(F.col("best_avg") - F.col("worst_avg"), 2).alias("gap")).orderBy(
        F.col("gap").desc(), "product_id")


SOURCE_RATING_GAP_SQL = f"""
WITH v AS (SELECT product_id, source, {S.fold('source')} AS sk, count(review_id) AS n, sum(rating) AS s,
                  count(rating) AS m
           FROM reviews WHERE product_id IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2),
l AS (SELECT sk, min(source) AS label FROM v GROUP BY sk),
ps AS (SELECT v.product_id, l.label AS source, sum(v.n) AS n, {S.mean_2dp('sum(v.s)', 'sum(v.m)')} AS avg_rating
       FROM v JOIN l ON v.sk = l.sk GROUP BY v.product_id, l.label HAVING sum(v.m) > 0),
g AS (SELECT product_id, count(*) AS sources, CAST(sum(n) AS BIGINT) AS total_reviews,
             max(avg_rating) AS best_avg, min(avg_rating) AS worst_avg,
             arg_max(source, (avg_rating, source)) AS best_source,
             arg_min(source, (avg_rating, source)) AS worst_source
      FROM ps GROUP BY product_id)
SELECT g.product_id, p.name AS product_name, CAST(g.sources AS BIGINT) AS sources, g.total_reviews,
       g.best_source, g.best_avg, g.worst_source, g.worst_avg, round(g.best_avg - g.worst_avg, 2) AS gap
FROM g LEFT JOIN products p ON g.product_id = p.product_id
WHERE g.sources >= 2
ORDER BY gap DESC, g.product_id
"""


def return_after_complaint(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Per complaint type: complaints, how many were followed by a review of the same
    customer on a later date, after how many days on average, and with which rating.

    A complaint is a dated review of a known customer rated 2 or lower; its follow-up
    is the customer's next dated review by date and then id.  Reviews are first reduced
    to one row per customer and day, since all complaints of a day share a follow-up."""
    kinds = [AVERAGE_LABEL if w == "average" else w for w in COMPLAINT_ORDER] + [None]
    low = reviews.where("review_date IS NOT NULL").withColumn(
        "_kind", F.when(F.col("rating") <= 2, F.coalesce(complaint_type("comments"), F.lit(""))))
    days = low.groupBy("customer_id", "review_date").agg(
        F.min(F.struct("review_id", "rating"))["rating"].alias("_rating"),
        *[count_when(F.col("_kind") == (k or "")).alias(f"_k{i}") for i, k in enumerate(kinds)])
    ahead = Window.partitionBy("customer_id").orderBy("review_date")
    days = days.join(customers.select("customer_id"), "customer_id", "left_semi").withColumns(
        {"_days": F.date_diff(F.lead("review_date").over(ahead), "review_date"), "_next": F.lead("_rating").over(ahead)})
    days = days.select("_days", "_next", F.explode(F.array(*[
        F.struct(F.lit(k).cast("string").alias("complaint_type"), F.col(f"_k{i}").alias("n")) for i, k in enumerate(kinds)])).alias("_c"))
    n = F.col("_c.n")
    return days.where("_c.n > 0").groupBy("_c.complaint_type").agg(
        F.sum(n).alias("complaints"), F.sum(F.when(F.col("_days").isNotNull(), n).otherwise(0)).alias("returned"),
        F.sum(F.col("_days") * n).alias("_days"), F.sum(F.col("_next") * n).alias("_s"),
        F.sum(F.when(F.col("_next").isNotNull(), n)).alias("_m")).select(
        "complaint_type", "complaints", "returned", mean_1dp("_days", "returned").alias("avg_days"),
        mean_2dp("_s", "_m").alias("avg_next_rating")).orderBy("complaint_type")


RETURN_AFTER_COMPLAINT_SQL = f"""
WITH r AS (SELECT * FROM reviews WHERE review_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)),
c AS (
  SELECT a.review_id, {S.complaint_type('a.comments')} AS complaint_type, a.review_date,
         (SELECT min(struct_pack(d := b.review_date, i := b.review_id, r := b.rating)) FROM r b
          WHERE b.customer_id = a.customer_id AND b.review_date > a.review_date) AS f
  FROM r a WHERE a.rating <= 2),
t AS (
  SELECT complaint_type, count(*) AS complaints, count(f) AS returned, CAST(sum(f.d - review_date) AS BIGINT) AS days,
         CAST(sum(f.r) AS BIGINT) AS s, count(f.r) AS m
  FROM c GROUP BY complaint_type)
SELECT complaint_type, complaints, returned,
       CAST(CASE WHEN returned > 0 THEN (days * 20 + returned) // (2 * returned) / 10 END AS DOUBLE) AS avg_days,
       {S.mean_2dp('s', 'm')} AS avg_next_rating
FROM t
"""
