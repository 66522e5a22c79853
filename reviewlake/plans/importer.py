"""The feed import: load every delivered survey, web and external file into
the store with the strict rules, keeping rejects, staging rows and counters.

How one run works, all as Spark jobs:

1. Each feed's deliveries are split into records (one Python call per
   file) and the split is written once under the run folder.
2. Files that cannot be loaded become ERROR rejects.  Records are checked
   with the feed's rules (`operators.validate`).
3. Valid survey records add customers with first-wins insert-if-absent
   (`integrate.first_wins_customers`); a survey record whose customer still
   does not exist at its load position is invalid.  Web and external
   records are checked against the customers known before their position.
4. The classified records are written once.  Valid records whose key
   (customer, source, stripped comment, ignoring case and accents) is held
   by a stored review are duplicates; among the rest, the first record per
   key in load order is inserted and later ones are duplicates.
5. New review and staging ids continue after the stored maximum and grow in
   load order (per-file offsets, row numbers within a file).
6. The new tables, the rejects and the per-feed counters are written to the
   run folder; stored rows are never changed.

Load order is feed by feed (survey, web, external) and, within a feed, by
received_at, file and record position.  With `order="time"` deliveries of
all feeds interleave by received_at, as a continuous ingest sees them; with
`order="month"` each UTC month is loaded feed by feed before the next one, and
the counters are kept by month.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions.checks import date_text_value, int_text_value
from reviewlake.functions.text import fold, strip
from reviewlake.operators import integrate, validate
from reviewlake.operators.cleaning import REVIEW_COLUMNS
from reviewlake.schemas import REJECTS, STATS
from reviewlake.session import checkpoint_root
from reviewlake.sources import feeds
from reviewlake.sources.store import Tables, write_table

FEED_ORDER = ("survey", "web", "external")


@dataclass(frozen=True)
class ImportResult:
    tables: Tables
    rejects: DataFrame
    stats: DataFrame
    staged_web: DataFrame
    staged_external: DataFrame
    waiting: DataFrame
    out: str


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    spark = SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    return F.to_date(F.to_utc_timestamp(ts, tz))


def utc_month(ts: Column) -> Column:
    return F.date_format(utc_day(ts), "yyyy-MM")


def _seq(feed: str, order: str) -> Column:
    rank = F.lit(feeds.FEED_RANK[feed])
    if order == "month":
        return F.struct(utc_month(F.col("received_at")).alias("a"), F.struct(rank, "received_at").alias("b"),
                        F.col("file").alias("c"), F.col("position").alias("d"))
    if order == "time":
        return F.struct(F.col("received_at").alias("a"), rank.alias("b"), F.col("file").alias("c"),
                        F.col("position").alias("d"))
    return F.struct(rank.alias("a"), F.col("received_at").alias("b"), F.col("file").alias("c"),
                    F.col("position").alias("d"))


def _persist(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


_CLASSIFIED_COLUMNS = ["feed", "seq", "file", "received_at", "position", "valid", "errors", "customer_id",
                       "rating", "comments", "review_date", "payload"]


def _classify_survey(split: DataFrame, customers: DataFrame, order: str, spark: SparkSession,
                     checkpoint: bool, profile: str, work: str) -> tuple[DataFrame, DataFrame]:
    rules = validate.lenient_survey_rows if profile == "lenient" else validate.validate_survey_rows
    # Written, since both the customers and the reviews need the checked records.
    recs = _persist(spark, rules(validate.survey_records(split)), os.path.join(work, "survey_records")).withColumn(
        "seq", _seq("survey", order))
    valid = recs.where("valid").select(
        "seq", int_text_value("customer_id").alias("customer_id"), "name", "email", "region")
    valid = valid.withColumn("_ek", fold(strip("email")))
    _, added = integrate.insert_new_customers(spark, customers, valid, checkpoint,
                                              strip_values=profile != "lenient")
    known = customers.select("customer_id", F.lit(None).cast(added.schema["since"].dataType).alias("since")
                             ).unionByName(added.select("customer_id", "since"))
    typed = recs.withColumn("customer_id", int_text_value("customer_id"))
    k = known.select(F.col("customer_id").alias("_kid"), F.col("since").alias("_since"))
    # A survey record sees customers stored or added at or before its own position.
    flagged = typed.join(k, (typed["customer_id"] == k["_kid"]) &
                         (k["_since"].isNull() | (k["_since"] <= typed["seq"])), "left")
    unknown = F.col("valid") & F.col("_kid").isNull()
    errors = F.when(unknown, F.array(F.concat(F.lit("customer_id "), F.col("customer_id").cast("string"),
                                              F.lit(" not in customers table")))).otherwise(F.col("errors"))
    out = flagged.withColumn("errors", errors).withColumn("valid", F.col("valid") & F.col("_kid").isNotNull())
    out = out.select(
        F.lit("survey").alias("feed"), "seq", "file", "received_at", "position", "valid", "errors", "customer_id",
        int_text_value("rating").try_cast("int").alias("rating"), strip("comments").alias("comments"),
        date_text_value("review_date").alias("review_date"), F.lit(None).cast("string").alias("payload"))
    return out, added


def _classify_web(split: DataFrame, known: DataFrame, order: str, profile: str) -> DataFrame:
    el = validate.web_elements(split).withColumn("seq", _seq("web", order))
    if profile == "lenient":
        v = validate.lenient_web_records(el, known, F.col("seq")).where("present")
    else:
        v = validate.validate_web_records(el, known, F.col("seq"))
    return v.select(F.lit("web").alias("feed"), "seq", "file", "received_at", "position", "valid", "errors",
                    "customer_id", "rating", strip("comments").alias("comments"),
                    utc_day(F.col("received_at")).alias("review_date"), F.col("element").alias("payload"))


def _classify_external(split: DataFrame, known: DataFrame, order: str, profile: str) -> DataFrame:
    rv = validate.xml_reviews(split).withColumn("seq", _seq("external", order))
    if profile == "lenient":
        v = validate.lenient_external_records(rv, known, F.col("seq")).where("present")
    else:
        v = validate.validate_external_records(rv, known, F.col("seq"))
    return v.select(F.lit("external").alias("feed"), "seq", "file", "received_at", "position", "valid", "errors",
                    "customer_id", "rating", "comments", utc_day(F.col("received_at")).alias("review_date"),
                    F.lit(None).cast("string").alias("payload"))


def _file_rejects(status: DataFrame) -> DataFrame:
    return status.where(~F.col("ok")).select(
        "source", "file", "received_at", F.lit(None).cast("bigint").alias("position"),
        F.lit("ERROR").alias("level"), F.array("reason").alias("errors"))


def classify(spark: SparkSession, tables: Tables, landing: dict[str, DataFrame], work: str,
             order: str = "feed", checkpoint: bool = True,
             profile: str = "strict") -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Split, check and validate every delivery of the given feeds.

    Returns (classified records, file statuses, added customers, file rejects);
    the classified records are written once under `work`."""
    parts, statuses = [], []
    added = None
    customers = tables.customers
    known = customers.select("customer_id")
    splits = {}
    for feed in FEED_ORDER:
        if feed not in landing:
            continue
        d = feeds.deliveries(landing[feed])
        split = {"survey": feeds.split_survey, "web": feeds.split_web, "external": feeds.split_external}[feed](d)
        splits[feed] = _persist(spark, split, os.path.join(work, f"split_{feed}"))
    if "survey" in splits:
        part, added = _classify_survey(splits["survey"], customers, order, spark, checkpoint, profile, work)
        parts.append(part)
        statuses.append(validate.survey_file_status(splits["survey"]))
        known = customers.select("customer_id", F.lit(None).cast(added.schema["since"].dataType).alias("since")
                                 ).unionByName(added.select("customer_id", "since"))
    if "web" in splits:
        parts.append(_classify_web(splits["web"], known, order, profile))
        statuses.append(validate.doc_file_status(splits["web"], "web"))
    if "external" in splits:
        parts.append(_classify_external(splits["external"], known, order, profile))
        statuses.append(validate.doc_file_status(splits["external"], "external"))
    classified = parts[0]
    for p in parts[1:]:
        classified = classified.unionByName(p)
    classified = _persist(spark, classified.select(*_CLASSIFIED_COLUMNS), os.path.join(work, "classified"))
    status = statuses[0]
    for s in statuses[1:]:
        status = status.unionByName(s)
    status = status.select("source", "file", "received_at", "ok", "reason")
    if added is None:
        added = spark.createDataFrame([], "customer_id bigint, name string, email string, region string, month string")
    else:
        month = F.col("since.a") if order == "month" else F.lit(None)
        added = _persist(spark, added.withColumn("month", month.cast("string")).drop("since"),
                         os.path.join(work, "added_customers"))
    return classified, status, added, _file_rejects(status)


def first_inserts(valid: DataFrame, stored_reviews: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Valid records that insert: the first record of its key in load order,
    when no stored review has that key.

    Taking the first record per key comes before the lookup in the stored
    reviews: that aggregate combines map-side, so a key repeated in a large
    share of the load costs one row per task, and the lookup then joins one
    row per key.  Only stored reviews of customers in this load can clash,
    so stored comments are folded for those customers alone.  The per-key
    firsts are checkpointed so the optimizer cannot move the lookup back
    under the aggregate."""
    keyed = valid.select("*", *integrate.review_key(F.col("customer_id"), F.col("feed"), F.col("comments")))
    cols = [c for c in valid.columns if c != "seq"]
    first = keyed.groupBy("_kc", "_ks", "_kt").agg(F.min(F.struct("seq", *cols)).alias("_f"))
    if checkpoint:
        first = first.checkpoint()
    known = stored_reviews.where(F.col("source").isNotNull() & F.col("comments").isNotNull())
    stored = integrate.stored_review_keys(known.join(valid.select("customer_id").distinct(), "customer_id", "left_semi"))
    # No key is NULL here; saying so spares the join a second folding that looks for NULLs.
    stored = stored.select("_kc", *[F.coalesce(k, F.lit("")).alias(k) for k in ("_ks", "_kt")])
    return first.join(stored, ["_kc", "_ks", "_kt"], "left_anti").select("_f.*")


def number_inserted(inserted: DataFrame, review_start: int, stage_starts: dict[str, int]) -> DataFrame:
    """New ids for inserted records in load order, in one pass.

    Rows are numbered within their delivery (one file), and each delivery
    gets two offsets from running sums over the small table of delivery
    sizes: over all feeds for review ids, and within its feed for the
    staging-table ids.  Adds `review_id` and `stage_id` (NULL for feeds
    without a staging table)."""
    key = ["feed", "file", "received_at"]
    seq = F.col("seq")
    sizes = inserted.groupBy(*key).agg(F.count(F.lit(1)).alias("_size"), F.first(seq["a"]).alias("_a"),
                                       F.first(seq["b"]).alias("_b"))
    order = [F.col("_a"), F.col("_b"), F.col("file"), F.col("received_at"), F.col("feed")]
    earlier = Window.partitionBy(F.lit(0)).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_in_feed = Window.partitionBy("feed").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*key, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_all"),
                           F.coalesce(F.sum("_size").over(earlier_in_feed), F.lit(0)).alias("_own"))
    rn = F.row_number().over(Window.partitionBy(*key).orderBy("position"))
    numbered = inserted.withColumn("_rn", rn).join(offsets, key, "inner")
    stage_start = None
    for feed, start in stage_starts.items():
        cond = F.col("feed") == feed
        stage_start = F.when(cond, F.lit(start)) if stage_start is None else stage_start.when(cond, F.lit(start))
    return (numbered.withColumn("review_id", (F.lit(review_start) + F.col("_all") + F.col("_rn")).cast("bigint"))
            .withColumn("stage_id", (stage_start + F.col("_own") + F.col("_rn")).cast("bigint"))
            .drop("_rn", "_all", "_own"))


def number_for_store(inserted: DataFrame, tables: Tables) -> DataFrame:
    """Inserted records with ids that follow those of the store."""
    return number_inserted(inserted, integrate.max_id(tables.reviews, "review_id"),
                           {"web": integrate.max_id(tables.raw_web_feedback, "id"),
                            "external": integrate.max_id(tables.raw_xml_reviews, "id")})


def new_rows(numbered: DataFrame) -> dict[str, DataFrame]:
    """The rows that numbered records add to reviews and to both staging tables."""
    product = F.when(F.col("feed") == "survey", 1).when(F.col("feed") == "web", 2).otherwise(3)
    customer, rating = F.col("customer_id").cast("bigint"), F.col("rating").cast("int")
    return {
        "reviews": numbered.select("review_id", customer.alias("customer_id"), product.cast("bigint").alias("product_id"),
                                   rating.alias("rating"), "comments", F.col("review_date").cast("date").alias("review_date"),
                                   F.col("feed").alias("source")),
        "raw_web_feedback": numbered.where(F.col("feed") == "web").select(F.col("stage_id").alias("id"), "payload"),
        "raw_xml_reviews": numbered.where(F.col("feed") == "external").select(
            F.col("stage_id").alias("id"), customer.alias("customer_id"), rating.alias("rating"), "comments")}


def _counters(classified: DataFrame, numbered: DataFrame, added: DataFrame, loads: DataFrame, order: str) -> DataFrame:
    """Outcome counts per feed, or per month and feed: one row for each in `loads`."""
    key = ["month", "source"] if order == "month" else ["source"]

    def by(df: DataFrame) -> DataFrame:
        return df.withColumn("month", utc_month(F.col("received_at"))) if order == "month" else df

    count = F.count(F.lit(1))
    parts = [
        by(classified).withColumnRenamed("feed", "source").groupBy(*key).agg(
            count.alias("total"), F.count(F.when(~F.col("valid"), 1)).alias("skipped_validation"),
            F.count(F.when(F.col("valid"), 1)).alias("_valid")),
        by(numbered).withColumnRenamed("feed", "source").groupBy(*key).agg(count.alias("reviews_inserted")),
        added.withColumn("source", F.lit("survey")).groupBy(*key).agg(count.alias("customers_inserted"))]
    stats = by(loads).select(*key).distinct()
    for part in parts:
        stats = stats.join(part, key, "left")
    stats = stats.na.fill(0).withColumn("skipped_duplicate", F.col("_valid") - F.col("reviews_inserted"))
    return stats.select(*key[:-1], *[F.col(f.name).cast(f.dataType) for f in STATS.fields])


def import_feeds(spark: SparkSession, tables: Tables, landing: dict[str, DataFrame], out: str,
                 order: str = "feed", checkpoint: bool = True, profile: str = "strict",
                 write: str = "full") -> ImportResult:
    """Load the deliveries in `landing` (feed name -> landing table) into the
    store and write the new store, rejects and counters under `out`.

    `profile="strict"` applies every field rule.  `profile="lenient"` only
    checks that the fields a record needs are present (survey records always
    are; web elements need all three keys; external reviews need an id and a
    rating), keeps customer fields as written, and rejects a record only when
    it would break the store's constraints; records failing the presence
    check are skipped without being counted.

    `write="full"` writes complete new tables under `out`.  `write="delta"`
    writes only the added customers, reviews and staging rows (as
    `new_<table>`), for appending to a table format on a large store; the
    returned tables then read the stored and the new rows together."""
    if write not in ("full", "delta"):
        raise ValueError(f"unknown write mode {write!r}")
    if profile not in ("strict", "lenient"):
        raise ValueError(f"unknown profile {profile!r}")
    checkpoint_root(spark)
    work = os.path.join(out, "_work")
    classified, status, added, file_rejects = classify(spark, tables, landing, work, order, checkpoint, profile)
    valid = classified.where("valid")
    inserted = first_inserts(valid, tables.reviews, checkpoint)

    numbered = _persist(spark, number_for_store(inserted, tables), os.path.join(work, "numbered"))
    web_new = numbered.where(F.col("feed") == "web").withColumn("id", F.col("stage_id"))
    xml_new = numbered.where(F.col("feed") == "external").withColumn("id", F.col("stage_id"))
    added_rows = {"customers": added.select("customer_id", "name", "email", "region"), **new_rows(numbered)}

    record_rejects = classified.where(~F.col("valid")).select(
        F.col("feed").alias("source"), "file", "received_at", "position", F.lit("WARNING").alias("level"),
        "errors")
    rejects = file_rejects.unionByName(record_rejects).select(*[f.name for f in REJECTS.fields])

    stats = _counters(classified, numbered, added, status if order == "month" else spark.createDataFrame(
        [(f,) for f in FEED_ORDER if f in landing], "source string"), order)
    # Records whose only fault is a customer whom nobody had introduced may be tried again.
    waiting = classified.where(~F.col("valid") & F.col("feed").isin("web", "external") & (F.size("errors") == 1)
                               & F.col("errors")[0].rlike(r"^customer_id -?\d+ not in customers table$"))

    staged_web = web_new.select("id", "file", "received_at", "position", "payload")
    staged_external = xml_new.select("id", "file", "received_at", "position", F.col("customer_id").cast("bigint"),
                                     F.col("rating").cast("int"), "comments")
    side = {"rejects": rejects, "stats": stats, "staged_web": staged_web, "staged_external": staged_external,
            "waiting": waiting}
    stored = {name: getattr(tables, name).select(*rows.columns) for name, rows in added_rows.items()}
    if write == "delta":
        # Only the rows this load adds are written; the caller appends them to
        # its tables, and the returned tables read stored and new rows together.
        read = {}
        for name, df in {**{f"new_{k}": v for k, v in added_rows.items()}, **side}.items():
            path = os.path.join(out, f"{name}.parquet")
            write_table(df, path)
            read[name] = spark.read.parquet(path)
        new_tables = Tables(products=tables.products,
                            **{k: v.unionByName(read[f"new_{k}"]) for k, v in stored.items()})
        return ImportResult(new_tables, read["rejects"], read["stats"], read["staged_web"],
                            read["staged_external"], read["waiting"], out)
    full = {"products": tables.products, **{name: stored[name].unionByName(rows) for name, rows in added_rows.items()}}
    read = {}
    for name, df in {**full, **side}.items():
        path = os.path.join(out, f"{name}.parquet")
        write_table(df, path)
        read[name] = spark.read.parquet(path)
    new_tables = Tables(customers=read["customers"], products=read["products"], reviews=read["reviews"],
                        raw_web_feedback=read["raw_web_feedback"], raw_xml_reviews=read["raw_xml_reviews"])
    return ImportResult(new_tables, read["rejects"], read["stats"], read["staged_web"], read["staged_external"],
                        read["waiting"], out)
