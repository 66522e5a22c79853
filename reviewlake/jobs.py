"""Ready-to-run jobs: each reads the store under `root` and returns one result.

Every function takes (spark, root), where `root` is a folder holding the
store's Parquet tables (customers, products, reviews, raw_web_feedback,
raw_xml_reviews) and the landing tables of delivered feed files
(survey_files, web_files, xml_files).  They are thin: the work is in the
operators, which take and return DataFrames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import (
    approx,
    arrivals,
    audits,
    cleaning,
    history,
    identity,
    integrate,
    reports,
    text_model,
    validate,
    views,
)
from reviewlake.plans import analysis, database, erasure, importer, incremental, integration, refresh
from reviewlake.schemas import REJECTS
from reviewlake.session import checkpoint_root, scratch_path
from reviewlake.sources import feeds, runs
from reviewlake.sources.feeds import FEEDS
from reviewlake.sources.store import read_landing, read_store, read_table, write_table
from reviewlake.streaming import jobs as streams


def _t(spark: SparkSession, root: str):
    return read_store(spark, root)


# ---- product, complaint, sentiment, trend and region reports ---------------

def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best-rated reviewed products (ties: more reviews, then lower id)."""
    t = _t(spark, root)
    return reports.top_products(t.reviews, t.products, k)


def complaint_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: reviews mentioning each complaint word, and all reviews."""
    return reports.complaint_keyword_counts(read_table(spark, root, "reviews"))


def complaints_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category: reviews mentioning each of six keywords, and any of them."""
    t = _t(spark, root)
    return reports.complaints_by_category(t.reviews, t.products)


def complaint_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review mentioning a complaint word, with customer, product and type."""
    t = _t(spark, root)
    return reports.complaint_reviews(t.reviews, t.customers, t.products)


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Every review with a customer, labelled from its rating alone."""
    t = _t(spark, root)
    return reports.review_sentiment(t.reviews, t.customers, t.products)


def sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each sentiment label over all reviews."""
    return reports.sentiment_summary(read_table(spark, root, "reviews"))


def product_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Every product, reviewed or not, with its sentiment split and average."""
    t = _t(spark, root)
    return reports.product_sentiment(t.reviews, t.products)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month with reviews: volume, average, positive and negative."""
    return reports.monthly_trend(read_table(spark, root, "reviews"))


def quarterly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar quarter with reviews: volume and average."""
    return reports.quarterly_trend(read_table(spark, root, "reviews"))


def source_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month and source (case- and accent-insensitive): volume and average."""
    return reports.source_trend(read_table(spark, root, "reviews"))


def category_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    """Per category: count, average, max, min, satisfied reviews and rate."""
    t = _t(spark, root)
    return reports.category_satisfaction(t.reviews, t.products)


def region_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per region: customers (reviewed or not), reviews, average, positives."""
    t = _t(spark, root)
    return reports.region_engagement(t.customers, t.reviews)


def reviews_with_customers(spark: SparkSession, root: str) -> DataFrame:
    """All reviews with their customer's name and region, best and newest first."""
    t = _t(spark, root)
    return reports.reviews_with_customers(t.reviews, t.customers)


def negative_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews rated 2 or lower with the customer's name and email."""
    t = _t(spark, root)
    return reports.negative_reviews(t.reviews, t.customers)


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every product, reviewed or not, with count, average and pos/neg counts."""
    t = _t(spark, root)
    return reports.product_ratings(t.reviews, t.products)


def region_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per region, including regions whose customers never reviewed."""
    t = _t(spark, root)
    return reports.region_review_counts(t.customers, t.reviews)


def topic_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: reviews mentioning delivery, quality, service, price, and the positive and
    negative keyword groups."""
    return reports.topic_keyword_counts(read_table(spark, root, "reviews"))


def top_performing_products(spark: SparkSession, root: str, min_avg: float = 4) -> DataFrame:
    """All reviewed products whose rounded average reaches `min_avg`."""
    t = _t(spark, root)
    return reports.top_performing_products(t.reviews, t.products, min_avg)


def top_products_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n best-rated products of each category (ties: more reviews, lower id)."""
    t = _t(spark, root)
    return reports.top_products_per_category(t.reviews, t.products, n)


def region_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region: count and share of each sentiment label among its reviews."""
    t = _t(spark, root)
    return reports.region_sentiment_summary(t.customers, t.reviews)


def product_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per product: volume, average, sentiment split, complaints, dates."""
    t = _t(spark, root)
    return reports.product_scorecard(t.reviews, t.products)


def region_category_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    """Average rating and satisfaction rate per (region, category) pair."""
    t = _t(spark, root)
    return reports.region_category_satisfaction(t.reviews, t.customers, t.products)


def customer_feedback_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: volume, average, negatives, sources used, first and last dates."""
    t = _t(spark, root)
    return reports.customer_feedback_profile(t.customers, t.reviews)


def repeat_complainers(spark: SparkSession, root: str, min_negative: int = 2) -> DataFrame:
    """Existing customers with at least `min_negative` reviews rated 2 or lower."""
    t = _t(spark, root)
    return reports.repeat_complainers(t.customers, t.reviews, min_negative)


def complaint_type_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume and average rating by first complaint type."""
    return reports.complaint_type_monthly(read_table(spark, root, "reviews"))


def product_monthly_rating_change(spark: SparkSession, root: str) -> DataFrame:
    """Per product and month: average rating and its change from the previous reviewed month of
    that product. The window runs over the aggregated (product, month) rows, at most one per
    month per product."""
    return reports.product_monthly_rating_change(read_table(spark, root, "reviews"))


# ---- views -----------------------------------------------------------------

def full_feedback_view(spark: SparkSession, root: str) -> DataFrame:
    """Every review with a customer, its customer and product details and a rating-based
    sentiment label; product columns are NULL without a product."""
    t = _t(spark, root)
    df = views.full_feedback_view(t.reviews, t.customers, t.products)
    df.createOrReplaceTempView("full_feedback_view")
    return df


def top_rated_products_view(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed products whose rounded average rating is at least 4."""
    t = _t(spark, root)
    df = views.top_rated_products_view(t.reviews, t.products)
    df.createOrReplaceTempView("top_rated_products_view")
    return df


def flagged_reviews_view(spark: SparkSession, root: str) -> DataFrame:
    """Reviews rated 2 or lower with the customer's name and email."""
    t = _t(spark, root)
    df = views.flagged_reviews_view(t.reviews, t.customers)
    df.createOrReplaceTempView("flagged_reviews_view")
    return df


def analysis_full_view(spark: SparkSession, root: str) -> DataFrame:
    """The wide view plus month, quarter, year, sentiment and first complaint type."""
    t = _t(spark, root)
    df = views.analysis_full_view(t.reviews, t.customers, t.products)
    df.createOrReplaceTempView("analysis_full_view")
    return df


# ---- audits ----------------------------------------------------------------

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Three rows of (table_name, row_count)."""
    t = _t(spark, root)
    return audits.table_row_counts(t.customers, t.products, t.reviews)


def orphaned_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row: the number of reviews whose customer does not exist."""
    t = _t(spark, root)
    return audits.orphaned_reviews(t.reviews, t.customers)


def duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows minus distinct text keys customer_id|source|comments (NULL when source or comments is
    NULL, and NULL keys are not distinct values)."""
    return audits.duplicate_check(read_table(spark, root, "reviews"))


def distinct_review_keys(spark: SparkSession, root: str) -> DataFrame:
    """Total reviews, distinct case- and accent-insensitive keys, difference."""
    return audits.distinct_review_keys(read_table(spark, root, "reviews"))


def invalid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row: non-NULL ratings outside 1 to 5."""
    return audits.invalid_ratings(read_table(spark, root, "reviews"))


def null_dates(spark: SparkSession, root: str) -> DataFrame:
    """One row: reviews without a date."""
    return audits.null_dates(read_table(spark, root, "reviews"))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per rating value, NULL included, ordered NULL first."""
    return audits.rating_distribution(read_table(spark, root, "reviews"))


def rating_distribution_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per rating value with a word label ('?' outside 1 to 5)."""
    return audits.rating_distribution_labelled(read_table(spark, root, "reviews"))


def import_summary(spark: SparkSession, root: str) -> DataFrame:
    """Post-load summary as one long (section, metric, value) table."""
    t = _t(spark, root)
    return audits.import_summary(t.customers, t.products, t.reviews)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every breach of the declared constraints as (table_name, rule, key)."""
    t = _t(spark, root)
    return audits.check_constraints(t.customers, t.products, t.reviews)


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row combining every audit count of the store."""
    t = _t(spark, root)
    return audits.data_quality_scorecard(t.customers, t.products, t.reviews)


def duplicate_review_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every group of reviews sharing the loader's duplicate key (customer_id, source, stripped
    comment; case- and accent-insensitive, NULL equal to NULL), with the first-wins survivor
    and all ids."""
    return audits.duplicate_review_groups(read_table(spark, root, "reviews"))


def cross_source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Comments one customer sent through two or more sources."""
    return audits.cross_source_duplicates(read_table(spark, root, "reviews"))


# ---- cleaning ----------------------------------------------------------------

def fill_unknown_region(spark: SparkSession, root: str) -> DataFrame:
    """NULL or exactly '' region becomes 'Unknown'; other values stay."""
    return cleaning.fill_unknown_region(read_table(spark, root, "customers"))


def clamp_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings below 1 become 1 and above 5 become 5; NULL stays NULL."""
    return cleaning.clamp_ratings(read_table(spark, root, "reviews"))


def trim_comments(spark: SparkSession, root: str) -> DataFrame:
    """Remove leading and trailing U+0020 from comments; NULL stays NULL."""
    return cleaning.trim_comments(read_table(spark, root, "reviews"))


# ---- feed files: checks, validation, bulk load -------------------------------

def _splits(spark: SparkSession, root: str):
    return (feeds.split_survey(feeds.deliveries(read_landing(spark, root, "survey_files"))),
            feeds.split_web(feeds.deliveries(read_landing(spark, root, "web_files"))),
            feeds.split_external(feeds.deliveries(read_landing(spark, root, "xml_files"))))


def check_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery of any feed: (source, file, received_at, ok, reason)."""
    return validate.check_feed_files(*_splits(spark, root))


def validate_survey_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every survey record with all its reasons for rejection."""
    split = feeds.split_survey(feeds.deliveries(read_landing(spark, root, "survey_files")))
    out = validate.validate_survey_rows(validate.survey_records(split))
    return out.select("file", "received_at", "position", "customer_id", "errors", "valid")


def validate_web_records(spark: SparkSession, root: str) -> DataFrame:
    """Every web element with converted id and rating, validity and reasons."""
    split = feeds.split_web(feeds.deliveries(read_landing(spark, root, "web_files")))
    out = validate.validate_web_records(validate.web_elements(split), read_table(spark, root, "customers"))
    return out.select("file", "received_at", "position", "customer_id", "rating", "valid", "errors")


def validate_external_records(spark: SparkSession, root: str) -> DataFrame:
    """Every external review with its integer id, stripped comment and reasons."""
    split = feeds.split_external(feeds.deliveries(read_landing(spark, root, "xml_files")))
    out = validate.validate_external_records(validate.xml_reviews(split),
                                             read_table(spark, root, "customers"))
    return out.select("file", "received_at", "position", "customer_id", "comments", "errors", "valid")


# ---- integration -------------------------------------------------------------

# Load day used for web and external reviews when no run date is given.
DEFAULT_RUN_DATE = "2025-01-01"


def _survey_split(spark: SparkSession, root: str) -> DataFrame:
    return feeds.split_survey(feeds.deliveries(read_landing(spark, root, "survey_files")))


def _bulk(spark: SparkSession, root: str) -> DataFrame:
    return integrate.bulk_load_survey(_survey_split(spark, root))


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or scratch_path(spark, name)


def bulk_load_survey(spark: SparkSession, root: str) -> DataFrame:
    """Survey records of every delivery by column position, typed, without checks."""
    return _bulk(spark, root)


def insert_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers plus records new on both id and email, first wins."""
    checkpoint_root(spark)
    customers, _ = integrate.insert_new_customers(
        spark, read_table(spark, root, "customers"), integrate.survey_customer_records(_bulk(spark, root)))
    return customers


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    """Insert survey customers or, on a clash, overwrite the matched customer's name and region
    (never its email); each customer keeps the values of its last matching record."""
    checkpoint_root(spark)
    return integrate.upsert_customers(spark, read_table(spark, root, "customers"), _bulk(spark, root))


def append_survey_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every bulk-loaded survey record with a customer id, appended as a survey review, with no
    de-duplication."""
    return integrate.append_survey_reviews(read_table(spark, root, "reviews"), _bulk(spark, root))


def extract_web_payloads(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Typed review rows from staged web payloads by path extraction."""
    return integrate.extract_web_payloads(read_table(spark, root, "raw_web_feedback"), run_date)


def append_first_web_reviews(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Staged web reviews appended only for customers with no web review yet."""
    return integrate.append_first_web_reviews(read_table(spark, root, "reviews"),
                                              read_table(spark, root, "raw_web_feedback"), run_date)


def append_staged_xml(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every staged external row with a customer id appended, no de-duplication."""
    return integrate.append_staged_xml(read_table(spark, root, "reviews"),
                                       read_table(spark, root, "raw_xml_reviews"), run_date)


def dedup_incoming_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows kept by first-wins de-duplication against stored reviews and earlier staged
    rows (smaller id), with NULL equal to NULL."""
    return integrate.dedup_incoming_reviews(read_table(spark, root, "raw_xml_reviews"),
                                            read_table(spark, root, "reviews"))


def seed_products(spark: SparkSession, root: str, rows: list[tuple]) -> DataFrame:
    """Existing products unchanged plus each seed row whose id is absent."""
    return integrate.seed_products(spark, read_table(spark, root, "products"), rows)


def integrate_staged_sources(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                             out: str | None = None) -> DataFrame:
    """Run the all-sources procedure and write customers, reviews and its status row under `out`."""
    checkpoint_root(spark)
    out = _out(spark, "integrate", out)
    new, status = integration.integrate_staged_sources(spark, _t(spark, root), _survey_split(spark, root), run_date, out)
    write_table(status, os.path.join(out, "status.parquet"))
    return new.reviews


def integration_script(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                       out: str | None = None) -> DataFrame:
    """Bulk-load the survey, upsert customers, append survey, first web and staged external
    reviews, then fill regions, clamp ratings and trim comments. Each step sees the previous
    step's tables; intermediate tables are written under `out` to cut lineage. Returns the
    final tables and their sizes (customers, reviews)."""
    checkpoint_root(spark)
    _, sizes = integration.integration_script(spark, _t(spark, root), _survey_split(spark, root),
                                              run_date, _out(spark, "integration-script", out))
    return sizes


def clean_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply fill_unknown_region to customers and clamp_ratings then trim_comments to reviews;
    return the new tables and the change counts."""
    t = _t(spark, root)
    cleaned, counts = cleaning.clean_tables(t)
    path = _out(spark, "clean", out)
    write_table(cleaned.customers, os.path.join(path, "customers.parquet"))
    write_table(cleaned.reviews, os.path.join(path, "reviews.parquet"))
    return counts


# ---- feed import ---------------------------------------------------------------

def _landing(spark: SparkSession, root: str, feed_names: tuple[str, ...] = ("survey", "web", "external")):
    tables = {name: table for name, table, _ in FEEDS}
    return {f: read_landing(spark, root, tables[f]) for f in feed_names}


def run_import(spark: SparkSession, root: str, feed_names: tuple[str, ...] = ("survey", "web", "external"),
               order: str = "feed", out: str | None = None, profile: str = "strict", write: str = "full"):
    """Import the landing tables under `root` into a copy of its store.

    Results are written to a new folder (under the session's checkpoint
    folder unless `out` is given), and every call loads what has been
    delivered by then.  See `plans.importer.import_feeds` for the profiles and
    write modes."""
    return importer.import_feeds(spark, _t(spark, root), _landing(spark, root, feed_names), _out(spark, "import", out), order,
                                 profile=profile, write=write)


def import_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per-feed counters of loading every delivered file into the store."""
    return run_import(spark, root).stats


def import_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The reviews table after the import: stored rows plus one per inserted record."""
    return run_import(spark, root).tables.reviews


def import_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customers table after the import: stored rows plus customers new on id and email."""
    return run_import(spark, root, ("survey",)).tables.customers


def import_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every file and record the import rejected, with feed, position, level and reasons.

    They are kept as table `rejects` under `out`, where those of a finished run
    replace the earlier ones."""
    out = _out(spark, "rejects", out)
    runs.append_run(spark, out, {"rejects": run_import(spark, root, write="delta").rejects})
    return runs.run_rows(spark, out, "rejects", REJECTS, last=True)


def import_staged_web(spark: SparkSession, root: str) -> DataFrame:
    """The web payloads the import appended to raw_web_feedback, one per inserted record."""
    return run_import(spark, root, write="delta").staged_web.select("file", "received_at", "position", "payload")


def import_staged_external(spark: SparkSession, root: str) -> DataFrame:
    """The external rows the import appended to raw_xml_reviews, one per inserted record."""
    return run_import(spark, root, write="delta").staged_external.select(
        "file", "received_at", "position", "customer_id", "rating", "comments")


def load_survey_feed(spark: SparkSession, root: str) -> DataFrame:
    """Counters of loading the survey deliveries alone."""
    return run_import(spark, root, ("survey",)).stats.drop("source")


def load_web_feed(spark: SparkSession, root: str) -> DataFrame:
    """Counters of loading the web deliveries alone, against the stored customers."""
    return run_import(spark, root, ("web",)).stats.drop("source", "customers_inserted")


def load_external_feed(spark: SparkSession, root: str) -> DataFrame:
    """Counters of loading the external deliveries alone, against the stored customers."""
    return run_import(spark, root, ("external",)).stats.drop("source", "customers_inserted")


def incremental_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load what was delivered since the last call with the same `out`, month by
    month, and return the counters of every month and feed.  `out` grows by the
    added rows; the store under `root` is read together with them."""
    return incremental.import_new_deliveries(spark, _t(spark, root), _landing(spark, root),
                                             _out(spark, "incremental-import", out))


def retry_rejected_reviews(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ingest what has arrived, then load the web and external reviews whose customer
    a later survey file introduced.  Both keep their progress and output under `work`."""
    work = _out(spark, "retry-rejected", work)
    stream_feed_ingest(spark, root, work)
    store = os.path.join(work, "output")
    if streams.latest_version(spark, store) is None:
        return spark.createDataFrame([(feed, 0, 0, 0, 0) for feed in ("external", "web")], incremental.RETRY_STATS)
    return incremental.retry_unknown_customers(
        spark, streams.ingested_store(spark, root, store), streams.ingested_rows(spark, store, "rejects"),
        streams.ingested_rows(spark, store, "waiting"), os.path.join(work, "retries"))


# ---- upkeep of the whole store ------------------------------------------------------

def repair_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The reviews without orphans and repeats, with real products and ratings from 1 to 5."""
    return refresh.repair_store(spark, _t(spark, root), _out(spark, "repair", out))


def standardise_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the store with one spelling per region, category and source; list what changed."""
    return refresh.standardise_labels(_t(spark, root), _out(spark, "labels", out))


def analysis_script(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all reports, the analysis rows and the checks as tables; list their sizes."""
    return analysis.run_analysis(spark, _t(spark, root), _out(spark, "analysis", out))


def full_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import, clean, repair and report in one go; summarise the store afterwards."""
    return refresh.full_refresh(spark, _t(spark, root), _landing(spark, root), _out(spark, "refresh", out))


def create_database(spark: SparkSession, root: str, name: str, products: list[tuple],
                    location: str | None = None) -> DataFrame:
    """Named tables and views over the store's rows, default products included."""
    checkpoint_root(spark)
    return database.create_database(spark, name, _out(spark, name, location), _t(spark, root), products)


# ---- identity, approximate and text analytics ------------------------------------

def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One row per linked id: the smallest id of its cluster and the cluster size."""
    checkpoint_root(spark)
    return identity.customer_identity_clusters(spark, read_table(spark, root, "customers"), _bulk(spark, root))


def customer_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids linked to several distinct emails and emails linked to several ids."""
    return identity.customer_identity_conflicts(read_table(spark, root, "customers"), _bulk(spark, root))


def approx_region_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per region: estimated customers and reviewers, exact review count."""
    t = _t(spark, root)
    return approx.approx_region_engagement(t.customers, t.reviews)


def approx_distinct_reviewers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product_id: exact review count and estimated distinct reviewers."""
    return approx.approx_distinct_reviewers_by_product(read_table(spark, root, "reviews"))


def approx_top_comment_terms(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k terms held by most low-rated reviews (ties by term)."""
    return approx.approx_top_comment_terms(read_table(spark, root, "reviews"), k)


def comment_sentiment_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train on rated reviews and predict for unrated ones; the accuracy on held-out
    reviews is written as table `metrics` under `out`."""
    predictions, metrics = text_model.comment_sentiment_model(read_table(spark, root, "reviews"))
    write_table(metrics, os.path.join(_out(spark, "comment-sentiment", out), "metrics.parquet"))
    return predictions


def feed_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery of any feed: (source, file, received_at, ok, reason)."""
    d = {name: feeds.deliveries(read_landing(spark, root, table)) for name, table, _ in feeds.FEEDS}
    status = validate.check_feed_files(feeds.split_survey(d["survey"]), feeds.split_web(d["web"]),
                                       feeds.split_external(d["external"]))
    return arrivals.feed_arrival_summary(d, status)


def _deliveries(spark: SparkSession, root: str, table: str) -> DataFrame:
    return feeds.deliveries(read_landing(spark, root, table))


def customer_region_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose last survey record names another region than the store."""
    records = validate.survey_records(feeds.split_survey(_deliveries(spark, root, "survey_files")))
    return identity.customer_region_changes(records, read_table(spark, root, "customers"))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name, email and region that a customer had, with the time each version held."""
    records = validate.survey_records(feeds.split_survey(_deliveries(spark, root, "survey_files")))
    return history.customer_history(validate.validate_survey_rows(records).where("valid"), read_table(spark, root, "customers"))


def review_backlog_by_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, how many records arrived how many days after their own date."""
    return arrivals.delivery_lag(
        validate.survey_records(feeds.split_survey(_deliveries(spark, root, "survey_files"))),
        feeds.split_web(_deliveries(spark, root, "web_files")),
        feeds.split_external(_deliveries(spark, root, "xml_files")))


# ---- referential actions (ids given by the caller) ------------------------------

def delete_customers(spark: SparkSession, root: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete the customers in `ids` and their reviews; write both tables."""

    new = cleaning.delete_customers(_t(spark, root), ids)
    path = _out(spark, "delete-customers", out)
    write_table(new.customers, os.path.join(path, "customers.parquet"))
    write_table(new.reviews, os.path.join(path, "reviews.parquet"))
    return spark.read.parquet(os.path.join(path, "reviews.parquet"))


def erase_customers(spark: SparkSession, root: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Write the store, its staging tables and the delivered files without the customers in `ids`."""
    return erasure.erase_customers(spark, _t(spark, root), _landing(spark, root), ids, _out(spark, "erase-customers", out))


def delete_products(spark: SparkSession, root: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete the products in `ids`; their reviews stay with no product."""

    new = cleaning.delete_products(_t(spark, root), ids)
    path = _out(spark, "delete-products", out)
    write_table(new.products, os.path.join(path, "products.parquet"))
    write_table(new.reviews, os.path.join(path, "reviews.parquet"))
    return spark.read.parquet(os.path.join(path, "reviews.parquet"))


def rekey_ids(spark: SparkSession, root: str, mapping: DataFrame, out: str | None = None) -> DataFrame:
    """Change customer ids by (old_id, new_id), checking collisions first."""

    new = cleaning.rekey_customers(_t(spark, root), mapping)
    path = _out(spark, "rekey", out)
    write_table(new.customers, os.path.join(path, "customers.parquet"))
    write_table(new.reviews, os.path.join(path, "reviews.parquet"))
    return spark.read.parquet(os.path.join(path, "reviews.parquet"))


def rekey_products(spark: SparkSession, root: str, mapping: DataFrame, out: str | None = None) -> DataFrame:
    """Change product ids by (old_id, new_id), checking collisions first."""
    new = cleaning.rekey_products(_t(spark, root), mapping)
    path = _out(spark, "rekey-products", out)
    write_table(new.products, os.path.join(path, "products.parquet"))
    write_table(new.reviews, os.path.join(path, "reviews.parquet"))
    return spark.read.parquet(os.path.join(path, "reviews.parquet"))


# ---- streaming ------------------------------------------------------------------
# Each job keeps its progress and its output under `work`.  Called again with the
# same folder it goes on where it stopped; without one it starts anew.

def _stream_dirs(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    base = _out(spark, name, work)
    return os.path.join(base, "checkpoint"), os.path.join(base, "output")


def stream_monthly_trend(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep the monthly trend current as reviews stream in."""
    ckpt, out = _stream_dirs(spark, "stream-monthly-trend", work)
    reviews = streams.read_review_stream(spark, *streams.table_source(spark, root, "reviews"))
    return streams.stream_monthly_trend(spark, reviews, ckpt, out)


def stream_flagged_reviews(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append each arriving flagged review to a Parquet sink, exactly once."""
    ckpt, out = _stream_dirs(spark, "stream-flagged-reviews", work)
    reviews = streams.read_review_stream(spark, *streams.table_source(spark, root, "reviews"))
    return streams.stream_flagged_reviews(spark, reviews, read_table(spark, root, "customers"), ckpt, out)


def stream_product_ratings_merge(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge every micro-batch into the product rating table."""
    ckpt, out = _stream_dirs(spark, "stream-product-ratings", work)
    reviews = streams.read_review_stream(spark, *streams.table_source(spark, root, "reviews"))
    return streams.stream_product_ratings_merge(spark, reviews, ckpt, out)


def stream_feed_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ingest arriving deliveries of all feeds with the import's rules."""
    checkpoint_root(spark)
    ckpt, out = _stream_dirs(spark, "stream-feed-ingest", work)
    landing = {feed: streams.read_landing_stream(spark, *streams.table_source(spark, root, table))
               for feed, table, _ in FEEDS}
    return streams.stream_feed_ingest(spark, landing, root, ckpt, out)


def run_lenient_import(spark: SparkSession, root: str, out: str | None = None):
    """The import under the lenient profile (presence checks and constraints only)."""
    return run_import(spark, root, out=out, profile="lenient")


# ---- further reports --------------------------------------------------------------

def source_rating_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per product: average rating of each feed source and the spread between the best and worst
    source, to spot channels that rate a product apart."""
    t = _t(spark, root)
    return reports.source_rating_gap(t.reviews, t.products)


def return_after_complaint(spark: SparkSession, root: str) -> DataFrame:
    """Per complaint type: do customers come back after a low rating, how soon, and how do they rate then."""
    t = _t(spark, root)
    return reports.return_after_complaint(t.reviews, t.customers)


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """How many rejected records or files each reason accounts for, per feed and level. Reasons
    that quote the offending value are counted by kind (the value and any customer number left
    out, so every "rating out of range" counts together); reasons naming a missing field keep
    the name."""
    return audits.rejects_by_reason(run_import(spark, root, write="delta").rejects)


def lenient_import(spark: SparkSession, root: str) -> DataFrame:
    """Per-feed counters of the import under the lenient profile."""
    return run_import(spark, root, profile="lenient").stats
