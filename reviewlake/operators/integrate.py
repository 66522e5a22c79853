"""Integration: conforming records into reviews, customer insert and upsert,
appends from the staging tables, de-duplication and id assignment.

Order matters in the store's rules (first record wins, ids grow in load
order), so every record carries a load position `seq`: a struct that sorts
in load order, such as (received_at, file, position).  The operators never
number rows with a global window; they aggregate per key (which Spark
pre-aggregates map-side, so hot keys stay cheap) and number rows within one
delivered file at most.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions.checks import date_text_value, int_text_value
from reviewlake.functions.text import fold, strip
from reviewlake.operators.cleaning import REVIEW_COLUMNS
from reviewlake.operators.identity import connected_components, star_edges
from reviewlake.schemas import PRODUCTS
from reviewlake.sources.feeds import SURVEY_FIELDS
from reviewlake.sources.store import Tables


# --------------------------------------------------------------------------
# ids


def max_id(df: DataFrame, col: str) -> int:
    """Largest id of a table (0 for an empty table)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def ids_from_unique(df: DataFrame, key: str, start: int, id_col: str) -> DataFrame:
    """New ids start+1, ... that follow an existing unique bigint `key` order.

    The offset from the smallest key keeps ids distinct and increasing in
    key order without numbering rows; the values may have gaps."""
    lo = df.agg(F.min(key)).first()[0]
    lo = int(lo) if lo is not None else 0
    return df.withColumn(id_col, (F.lit(start) + F.col(key) - F.lit(lo) + F.lit(1)).cast("bigint"))


def ids_in_load_order(df: DataFrame, group_cols: list[str], group_order: list[Column],
                      position: str, start: int, id_col: str) -> DataFrame:
    """Dense new ids start+1, ... in load order: groups (delivered files) in
    `group_order`, rows within a group by `position`.

    Row numbers are taken within each group (one file), and the per-group
    offsets come from a running sum over the small table of group sizes.
    """
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"),
                                         *[F.first(c).alias(f"_o{i}") for i, c in enumerate(group_order)])
    order = [F.col(f"_o{i}") for i in range(len(group_order))] + [F.col(c) for c in group_cols]
    w_all = Window.partitionBy(F.lit(0)).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(w_all), F.lit(0))).select(
        *group_cols, "_offset")
    w = Window.partitionBy(*group_cols).orderBy(position)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    out = ranked.join(offsets, group_cols, "inner")
    return out.withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_rn")).cast("bigint")).drop(
        "_offset", "_rn")


# --------------------------------------------------------------------------
# bulk survey load (by position)


def bulk_load_survey(split: DataFrame) -> DataFrame:
    """Typed survey staging rows, fields taken by position, without checks.

    `split` comes from `sources.feeds.split_survey`; the first record of each
    file is skipped whatever it says."""
    f = F.col("fields")

    def at(i: int) -> Column:
        return F.try_element_at(f, F.lit(i + 1))

    cols = {n: at(i) for i, n in enumerate(SURVEY_FIELDS)}
    return split.where(F.col("position") >= 2).select(
        "file", "received_at", "position",
        int_text_value(cols["customer_id"]).alias("customer_id"),
        cols["name"].alias("name"), cols["email"].alias("email"), cols["region"].alias("region"),
        int_text_value(cols["rating"]).try_cast("int").alias("rating"),
        cols["comments"].alias("comments"),
        date_text_value(cols["review_date"]).alias("review_date"))


def load_seq(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


# --------------------------------------------------------------------------
# customers


def _email_key(c: str | Column) -> Column:
    return fold(strip(F.col(c) if isinstance(c, str) else c))


def _walk_in_order(spark: SparkSession, records: DataFrame, checkpoint: bool) -> DataFrame:
    """The records that a walk in `seq` order adds, none of them clashing with a
    stored customer.

    Only records linked by shared ids and emails can block each other, so each such
    group is walked on its own.  A group streams through its task in order; only its
    added ids and emails are held there."""
    rest = [c for c in records.columns if c not in ("seq", "customer_id", "_ek")]
    firsts = records.groupBy("customer_id", "_ek").agg(F.min(F.struct("seq", *rest)).alias("_r"))
    if checkpoint:
        firsts = firsts.checkpoint()
    groups = connected_components(spark, star_edges(firsts), firsts.select(F.col("customer_id").alias("node")).distinct(),
                                  checkpoint)

    def walk(batches):
        group, taken = None, set()
        for batch in batches:
            added = []
            for row, (of, who, email) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                if of != group:
                    group, taken = of, set()
                if who not in taken and email not in taken:
                    taken |= {who, email}
                    added.append(row)
            yield batch.take(pa.array(added, pa.int64())).select(["customer_id", "_ek"])

    ordered = (firsts.join(groups, F.col("customer_id") == F.col("node")).select(
        "component", "customer_id", "_ek", F.col("_r.seq").alias("seq"))
        .repartition("component").sortWithinPartitions("component", "seq").drop("seq"))
    added = ordered.mapInArrow(walk, firsts.select("customer_id", "_ek").schema)
    return firsts.join(added, ["customer_id", "_ek"]).select("customer_id", "_ek", "_r.*")


def first_wins_customers(spark: SparkSession, records: DataFrame, customers: DataFrame,
                         checkpoint: bool = True) -> DataFrame:
    """Records that insert-if-absent would add, walking them in `seq` order.

    A record is added when neither its customer_id nor its email key belongs
    to a stored customer or to a record added before it.  Set-based rounds:
    drop records clashing with stored customers; accept every record that
    comes first among the remaining ones on both its id and its email (no
    earlier record can block it); drop the remaining records that clash with
    those; repeat once.  Ordinary data needs no more, and no id or email with
    many records is left.  What then remains are chains of clashing records,
    which are walked in order, each linked group on its own.

    `records` has columns seq, customer_id, _ek (email key) and payload
    columns; returns the accepted records.
    """
    stored_ids = customers.select("customer_id")
    stored_emails = customers.select(_email_key("email").alias("_ek"))
    remaining = (records.join(stored_ids, "customer_id", "left_anti")
                 .join(stored_emails, "_ek", "left_anti"))
    if checkpoint:
        # Each round reads the records several times, and they may still have to be parsed.
        remaining = remaining.checkpoint()
    accepted: DataFrame | None = None
    for _ in range(2):
        by_id = remaining.groupBy("customer_id").agg(F.min("seq").alias("_first"))
        by_email = remaining.groupBy("_ek").agg(F.min("seq").alias("_first"))
        winners = (remaining.join(by_id, ["customer_id"], "inner").where(F.col("seq") == F.col("_first"))
                   .drop("_first")
                   .join(by_email, ["_ek"], "inner").where(F.col("seq") == F.col("_first")).drop("_first"))
        if checkpoint:
            winners = winners.checkpoint()
        accepted = winners if accepted is None else accepted.unionByName(winners)
        rest = (remaining.join(winners.select("customer_id"), "customer_id", "left_anti")
                .join(winners.select("_ek"), "_ek", "left_anti"))
        if checkpoint:
            rest = rest.checkpoint()
        if rest.isEmpty():
            return accepted
        remaining = rest
    chained = _walk_in_order(spark, remaining, checkpoint)
    return accepted.unionByName(chained.checkpoint() if checkpoint else chained)


def survey_customer_records(bulk: DataFrame) -> DataFrame:
    """Bulk records with an integer id and a non-empty stripped email, in load order."""
    return (bulk.where(F.col("customer_id").isNotNull() & (F.coalesce(strip("email"), F.lit("")) != ""))
            .withColumn("seq", load_seq("received_at", "file", "position"))
            .withColumn("_ek", _email_key("email")))


def insert_new_customers(spark: SparkSession, customers: DataFrame, records: DataFrame,
                         checkpoint: bool = True, strip_values: bool = True) -> tuple[DataFrame, DataFrame]:
    """Stored customers plus records new on both id and email, first wins.

    `records` carries seq, customer_id, name, email, region (and _ek).  Added
    customers keep the record's stripped text, or the text as written when
    `strip_values` is false.  Returns (customers afterwards, the added
    customers with their `since`)."""
    if "_ek" not in records.columns:
        records = records.withColumn("_ek", _email_key("email"))
    won = first_wins_customers(spark, records, customers, checkpoint)
    tidy = strip if strip_values else F.col
    added = won.select("customer_id", tidy("name").alias("name"), tidy("email").alias("email"),
                       tidy("region").alias("region"), F.col("seq").alias("since"))
    out = customers.select("customer_id", "name", "email", "region").unionByName(
        added.drop("since"))
    return out, added


def upsert_customers(spark: SparkSession, customers: DataFrame, bulk: DataFrame,
                     checkpoint: bool = True) -> DataFrame:
    """Insert survey customers or, on a clash, overwrite the matched customer's
    name and region (never its email); each customer keeps the values of its
    last matching record.

    Records with NULL customer_id or NULL email are skipped.  A record
    inserts exactly when insert-if-absent would add it; every other record
    updates the customer that owns its id at that moment, else the one that
    owns its email."""
    recs = (bulk.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
            .withColumn("seq", load_seq("received_at", "file", "position"))
            .withColumn("_ek", _email_key("email")))
    inserted = first_wins_customers(spark, recs, customers, checkpoint)
    ins = inserted.select("customer_id", "email", F.col("seq").alias("since"))
    stored = customers.select("customer_id", "email").withColumn("since", F.lit(None).cast(ins.schema["since"].dataType))
    everyone = stored.unionByName(ins)
    owners_id = everyone.select(F.col("customer_id").alias("_tid"), F.col("since").alias("_ts"))
    owners_em = everyone.select(F.col("customer_id").alias("_eid"), F.col("since").alias("_es"),
                                _email_key("email").alias("_ek"))
    owners_em = owners_em.groupBy("_ek").agg(F.min(F.struct("_es", "_eid")).alias("_o")).select(
        "_ek", F.col("_o._eid").alias("_eid"), F.col("_o._es").alias("_es"))
    r = recs.select("seq", "customer_id", "_ek", "name", "region")
    by_id = r.join(owners_id, (r["customer_id"] == owners_id["_tid"]) &
                   (owners_id["_ts"].isNull() | (owners_id["_ts"] <= r["seq"])), "left")
    by_em = by_id.join(owners_em, (by_id["_ek"] == owners_em["_ek"]) &
                       (owners_em["_es"].isNull() | (owners_em["_es"] <= by_id["seq"])), "left").drop(
        owners_em["_ek"])
    targeted = by_em.withColumn("target", F.coalesce("_tid", "_eid")).where(F.col("target").isNotNull())
    last = targeted.groupBy("target").agg(F.max(F.struct("seq", "name", "region")).alias("_l")).select(
        F.col("target").alias("customer_id"), F.lit(True).alias("_hit"),
        F.col("_l.name").alias("_name"), F.col("_l.region").alias("_region"))
    base = customers.select("customer_id", "name", "email", "region").unionByName(
        inserted.select("customer_id", "name", "email", "region"))
    j = base.join(last, "customer_id", "left")
    # The last matching record sets name and region, a NULL region included.
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("customer_id", F.when(hit, F.col("_name")).otherwise(F.col("name")).alias("name"),
                    "email", F.when(hit, F.col("_region")).otherwise(F.col("region")).alias("region"))


def seed_products(spark: SparkSession, products: DataFrame, rows: list[tuple]) -> DataFrame:
    """Existing products unchanged plus each seed row (id, name, category,
    price) whose id is absent."""
    seeds = spark.createDataFrame([(int(a), b, c, d) for a, b, c, d in rows],
                                  "product_id bigint, name string, category string, price string").select(
        "product_id", "name", "category", F.col("price").cast("decimal(10,2)").alias("price"))
    missing = seeds.join(products.select("product_id"), "product_id", "left_anti")
    return products.select(*[f.name for f in PRODUCTS.fields]).unionByName(missing)


# --------------------------------------------------------------------------
# staged rows into reviews


def as_reviews(df: DataFrame, source: str, product_id: int, review_date: Column) -> DataFrame:
    """Conform rows with customer_id, rating, comments (and review_id) into reviews."""
    return df.select(
        F.col("review_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.lit(product_id).cast("bigint").alias("product_id"), F.col("rating").cast("int"),
        F.col("comments").cast("string"), review_date.cast("date").alias("review_date"),
        F.lit(source).alias("source"))


def append_survey_reviews(reviews: DataFrame, bulk: DataFrame) -> DataFrame:
    """Every bulk-loaded survey record with a customer id, appended as a survey
    review, with no de-duplication."""
    new = bulk.where(F.col("customer_id").isNotNull())
    start = max_id(reviews, "review_id")
    new = ids_in_load_order(new, ["file", "received_at"], [F.col("received_at"), F.col("file")],
                            "position", start, "review_id")
    return reviews.select(*REVIEW_COLUMNS).unionByName(
        as_reviews(new, "survey", 1, F.col("review_date")))


def _json_int_strict(x: Column) -> Column:
    """Integer of a JSON value: an integer number, or a string of integer text."""
    kind = F.schema_of_variant(x)
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(x, "$", "bigint"))
            .when(kind == "STRING", int_text_value(F.try_variant_get(x, "$", "string"))))


def extract_web_payloads(raw: DataFrame, run_date: str) -> DataFrame:
    """Typed review rows from staged web payloads by path extraction.

    A payload that is not exactly one JSON object gives NULLs.  The parser
    stops after a first value, so the payload must also parse as the only
    element of an array and as the value of a key.  Of a repeated key the last
    value counts, which the session has to allow."""
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    alone = (F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), "payload", F.lit("}"))).isNotNull())
    v = F.when(alone, F.try_parse_json(F.col("payload")))
    df = raw.withColumn("_v", v).withColumn(
        "_obj", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))

    def key(k: str) -> Column:
        return F.when(F.col("_obj"), F.variant_get(F.col("_v"), f"$.{k}", "variant"))

    comments = key("comments")
    return df.select(
        "id",
        _json_int_strict(key("customer_id")).alias("customer_id"),
        F.lit(2).cast("bigint").alias("product_id"),
        _json_int_strict(key("rating")).try_cast("int").alias("rating"),
        F.when(F.schema_of_variant(comments) == "STRING",
               F.try_variant_get(comments, "$", "string")).alias("comments"),
        F.lit(run_date).cast("date").alias("review_date"),
        F.lit("web").alias("source"))


def append_first_web_reviews(reviews: DataFrame, raw_web: DataFrame, run_date: str) -> DataFrame:
    """Staged web reviews appended only for customers with no web review yet."""
    staged = extract_web_payloads(raw_web, run_date).where(F.col("customer_id").isNotNull())
    has_web = reviews.where(fold("source") == F.lit("web")).select("customer_id")
    new = staged.join(has_web, "customer_id", "left_anti")
    new = ids_from_unique(new, "id", max_id(reviews, "review_id"), "review_id")
    return reviews.select(*REVIEW_COLUMNS).unionByName(new.select(*REVIEW_COLUMNS))


def append_staged_xml(reviews: DataFrame, raw_xml: DataFrame, run_date: str) -> DataFrame:
    """Every staged external row with a customer id appended, no de-duplication."""
    new = raw_xml.where(F.col("customer_id").isNotNull())
    new = ids_from_unique(new, "id", max_id(reviews, "review_id"), "review_id")
    return reviews.select(*REVIEW_COLUMNS).unionByName(as_reviews(new, "external", 3, F.lit(run_date)))


def review_key(customer_id: Column, source: Column, comments: Column) -> list[Column]:
    """The loader's duplicate key: customer, source and stripped comment,
    compared ignoring case and accents."""
    return [customer_id.alias("_kc"), fold(source).alias("_ks"), fold(strip(comments)).alias("_kt")]


def stored_review_keys(reviews: DataFrame) -> DataFrame:
    return reviews.select(*review_key(F.col("customer_id"), F.col("source"), F.col("comments"))).distinct()


def _null_safe_key_cond(a: DataFrame, b: DataFrame) -> Column:
    return (a["_kc"].eqNullSafe(b["_kc"]) & a["_ks"].eqNullSafe(b["_ks"]) & a["_kt"].eqNullSafe(b["_kt"]))


def dedup_incoming_reviews(raw_xml: DataFrame, reviews: DataFrame, source: str = "external") -> DataFrame:
    """Staged rows kept by first-wins de-duplication against stored reviews
    and earlier staged rows (smaller id), with NULL equal to NULL: the first
    row of each key, unless a stored review has the key."""
    inc = raw_xml.select("id", "customer_id", "rating", strip("comments").alias("comments"))
    inc = inc.select("*", *review_key(F.col("customer_id"), F.lit(source), F.col("comments")))
    # First row per key before the stored lookup: combines map-side, so a
    # heavily repeated key is one row by the time it is joined.
    first = inc.groupBy("_kc", "_ks", "_kt").agg(
        F.min(F.struct("id", "customer_id", "rating", "comments")).alias("_f"))
    stored = stored_review_keys(reviews)
    fresh = first.join(stored, _null_safe_key_cond(first, stored), "left_anti")
    return fresh.select("_f.id", "_f.customer_id", "_f.rating", "_f.comments").orderBy("id")


def integrate_staged_sources(spark: SparkSession, tables: Tables, bulk: DataFrame,
                             run_date: str, checkpoint: bool = True) -> tuple[Tables, DataFrame]:
    """The all-sources procedure: add new survey customers (first wins), then
    append every staged web and external row with a customer id as reviews,
    with no de-duplication.  Not idempotent: a rerun appends again.

    Returns the new tables and a one-row status frame."""
    customers, _ = insert_new_customers(spark, tables.customers, survey_customer_records(bulk), checkpoint)
    web = extract_web_payloads(tables.raw_web_feedback, run_date).where(F.col("customer_id").isNotNull())
    start = max_id(tables.reviews, "review_id")
    web = ids_from_unique(web, "id", start, "review_id")
    web_max = web.agg(F.max("review_id")).first()[0]
    xml = tables.raw_xml_reviews.where(F.col("customer_id").isNotNull())
    xml = ids_from_unique(xml, "id", int(web_max) if web_max is not None else start, "review_id")
    reviews = (tables.reviews.select(*REVIEW_COLUMNS)
               .unionByName(web.select(*REVIEW_COLUMNS))
               .unionByName(as_reviews(xml, "external", 3, F.lit(run_date))))
    status = spark.createDataFrame([("Integration complete",)], "status string")
    return tables.with_(customers=customers, reviews=reviews), status
