"""Feed validation: whole-file checks and record-by-record rules.

Input frames come from `sources.feeds.split_*`.  Every rule is a Spark
expression; a record's reasons are collected into an `errors` array in the
order the rules are listed, so a record carries all of its faults at once.

Customer existence is a join against the known customers.  `known` has a
`customer_id` column and an optional `since` column: the load position at
which a customer was added (NULL for stored customers).  A record only sees
customers added before it, which lets one load interleave feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.checks import (
    date_text_value,
    int_text_value,
    is_valid_email,
    is_valid_rating_text,
)
from reviewlake.functions.text import strip
from reviewlake.sources.feeds import (
    FEED_FIELDS,
    MISSING_COLUMNS,
    SURVEY_FIELDS,
)

KEY = ["file", "received_at"]


def _quoted(prefix: str, value: Column, suffix: str = "'") -> Column:
    return F.concat(F.lit(prefix), value, F.lit(suffix))


def _errors(*parts: Column) -> Column:
    return F.array_compact(F.array(*parts))


# --------------------------------------------------------------------------
# whole-file checks


def _has_all_columns() -> Column:
    return F.forall(F.array(*[F.lit(n) for n in SURVEY_FIELDS]), lambda n: F.array_contains(F.col("header"), n))


def survey_file_status(split: DataFrame) -> DataFrame:
    """ok when the header names all seven survey columns exactly."""
    header = split.where(F.col("position") == 1)
    return header.select(*KEY, F.lit("survey").alias("source"), _has_all_columns().alias("ok")).withColumn(
        "reason", F.when(~F.col("ok"), F.lit(MISSING_COLUMNS)))


def doc_file_status(split: DataFrame, source: str) -> DataFrame:
    """ok when the file parsed as one document of the expected shape."""
    return split.where(F.col("position") == 0).select(
        *KEY, F.lit(source).alias("source"), F.col("reason").isNull().alias("ok"), "reason")


def check_feed_files(survey_split: DataFrame, web_split: DataFrame, xml_split: DataFrame) -> DataFrame:
    """One row per delivery of any feed: (source, file, received_at, ok, reason)."""
    parts = [survey_file_status(survey_split), doc_file_status(web_split, "web"),
             doc_file_status(xml_split, "external")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "file", "received_at", "ok", "reason")


# --------------------------------------------------------------------------
# survey


def _field_by_name(name: str) -> Column:
    """Value of the last header column called `name`; NULL when absent or short."""
    header, fields = F.col("header"), F.col("fields")
    from_end = F.array_position(F.reverse(header), F.lit(name))
    index = F.size(header) - from_end + 1
    return F.when(from_end > 0, F.try_element_at(fields, index.cast("int")))


def survey_records(split: DataFrame) -> DataFrame:
    """Records of loadable survey files, with the seven fields matched by header name."""
    recs = split.where((F.col("position") >= 2) & _has_all_columns())
    return recs.select(*KEY, "position", *[_field_by_name(n).alias(n) for n in SURVEY_FIELDS])


def survey_errors() -> Column:
    """Reasons a survey record is rejected, in rule order."""
    empty = [F.when(F.coalesce(strip(F.col(n)) == "", F.lit(True)), F.lit(f"empty field '{n}'"))
             for n in SURVEY_FIELDS]

    def given(n: str) -> Column:
        return F.col(n).isNotNull() & (F.col(n) != "")

    return _errors(
        *empty,
        F.when(given("email") & ~is_valid_email("email"), _quoted("invalid email '", F.col("email"))),
        F.when(given("rating") & ~is_valid_rating_text("rating"),
               _quoted("rating out of range '", F.col("rating"))),
        F.when(given("review_date") & date_text_value("review_date").isNull(),
               _quoted("invalid date '", F.col("review_date"))),
        F.when(given("customer_id") & int_text_value("customer_id").isNull(),
               _quoted("non-integer customer_id '", F.col("customer_id"))),
    )


def validate_survey_rows(records: DataFrame) -> DataFrame:
    """Every survey record with all its reasons for rejection."""
    out = records.withColumn("errors", survey_errors())
    return out.withColumn("valid", F.size("errors") == 0)


# --------------------------------------------------------------------------
# web


def web_elements(split: DataFrame) -> DataFrame:
    """Elements of loadable web files: (file, received_at, position, element)."""
    return split.where(F.col("position") >= 1).select(*KEY, "position", "element")


def _json_int(x: Column) -> Column:
    """Integer of a JSON value: numbers truncate toward zero, true is 1 and
    false 0, strings must hold integer text; anything else is NULL."""
    kind = F.schema_of_variant(x)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN") | \
        kind.startswith("DECIMAL")
    return (F.when(numeric, F.try_variant_get(x, "$", "bigint"))
            .when(kind == "STRING", int_text_value(F.try_variant_get(x, "$", "string"))))


def web_fields(elements: DataFrame) -> DataFrame:
    """Typed view of each element: presence, text and integer of each key."""
    v = F.try_parse_json(F.col("element"))
    df = elements.withColumn("_v", v).withColumn(
        "_obj", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))
    for k in FEED_FIELDS:
        x = F.variant_get(F.col("_v"), f"$.{k}", "variant")
        df = df.withColumn(f"_{k}", F.when(F.col("_obj"), x))
        df = df.withColumn(f"_{k}_kind", F.schema_of_variant(F.col(f"_{k}")))
        df = df.withColumn(f"_{k}_text", F.when(F.col(f"_{k}_kind") == "STRING",
                                                  F.try_variant_get(F.col(f"_{k}"), "$", "string")))
    return (df.withColumn("customer_id", _json_int(F.col("_customer_id")))
            .withColumn("rating", _json_int(F.col("_rating")).try_cast("int"))
            .withColumn("comments", F.col("_comments_text")))


def web_errors() -> Column:
    def present(k: str) -> Column:
        return F.col(f"_{k}").isNotNull()

    def empty_text(k: str) -> Column:
        return F.coalesce(strip(F.col(f"_{k}_text")) == "", F.lit(False))

    raw = {k: F.to_json(F.col(f"_{k}")) for k in FEED_FIELDS}
    return _errors(
        F.when(~F.col("_obj"), F.lit("record is not a JSON object")),
        *[F.when(F.col("_obj") & (~present(k) | empty_text(k)), F.lit(f"missing/empty key '{k}'"))
          for k in FEED_FIELDS],
        F.when(present("rating") & ~F.coalesce(F.col("rating").between(1, 5), F.lit(False)),
               _quoted("rating out of range '", raw["rating"])),
        F.when(present("comments") & ~empty_text("comments") & (F.col("_comments_kind") != "STRING"),
               _quoted("comments is not text '", raw["comments"])),
        F.when(present("customer_id") & ~empty_text("customer_id") & F.col("customer_id").isNull(),
               _quoted("non-integer customer_id '", raw["customer_id"])),
        F.when(F.col("customer_id").isNotNull() & ~F.col("_known"),
               F.concat(F.lit("customer_id "), F.col("customer_id").cast("string"),
                        F.lit(" not in customers table"))),
    )


def _with_known(df: DataFrame, known: DataFrame, seq: Column | None) -> DataFrame:
    """Add `_known`: the record's customer_id exists before the record's load position."""
    since = F.col("since") if "since" in known.columns else F.lit(None)
    # Only the ids these records name matter; one row per id, where a stored
    # customer (since NULL) wins over a later addition.
    wanted = df.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    k = known.select("customer_id", since.alias("_since")).join(wanted, "customer_id", "left_semi").groupBy(
        F.col("customer_id").alias("_kid")).agg(
        F.when(F.count(F.when(F.col("_since").isNull(), 1)) > 0, F.lit(None))
        .otherwise(F.min("_since")).alias("_since"))
    cond = df["customer_id"] == k["_kid"]
    if seq is not None:
        cond = cond & (k["_since"].isNull() | (k["_since"] < seq))
    else:
        cond = cond & k["_since"].isNull()
    flagged = df.join(k.withColumn("_hit", F.lit(True)), cond, "left")
    return flagged.withColumn("_known", F.coalesce(F.col("_hit"), F.lit(False))).drop("_kid", "_since", "_hit")


def validate_web_records(elements: DataFrame, known: DataFrame, seq: Column | None = None) -> DataFrame:
    """Every web element with converted id and rating, validity and reasons."""
    df = _with_known(web_fields(elements), known, seq)
    df = df.withColumn("errors", web_errors()).withColumn("valid", F.size("errors") == 0)
    return df


# --------------------------------------------------------------------------
# external


def xml_reviews(split: DataFrame) -> DataFrame:
    """Review rows of well-formed external files, fields stripped."""
    recs = split.where(F.col("position") >= 1)
    return recs.select(*KEY, "position", *[strip(F.col(k)).alias(f"_{k}") for k in FEED_FIELDS])


def external_errors() -> Column:
    cid, rt = F.col("_customer_id"), F.col("_rating")
    return _errors(
        F.when(cid == "", F.lit("missing <customer_id>")),
        F.when(rt == "", F.lit("missing <rating>")),
        F.when((rt != "") & ~is_valid_rating_text(rt), _quoted("rating out of range '", rt)),
        F.when((cid != "") & F.col("customer_id").isNull(), _quoted("non-integer customer_id '", cid)),
        F.when(F.col("customer_id").isNotNull() & ~F.col("_known"),
               F.concat(F.lit("customer_id "), F.col("customer_id").cast("string"),
                        F.lit(" not in customers table"))),
    )


def validate_external_records(reviews: DataFrame, known: DataFrame, seq: Column | None = None) -> DataFrame:
    """Every external review with its integer id, stripped comment and reasons."""
    df = (reviews.withColumn("customer_id", int_text_value("_customer_id"))
          .withColumn("rating", int_text_value("_rating").try_cast("int"))
          .withColumn("comments", F.col("_comments")))
    df = _with_known(df, known, seq)
    return df.withColumn("errors", external_errors()).withColumn("valid", F.size("errors") == 0)


# --------------------------------------------------------------------------
# lenient profile: presence checks only, then the store's own constraints


def lenient_survey_rows(records: DataFrame) -> DataFrame:
    """Survey records under the lenient profile.

    Every record is present; reasons are only the breaches of the store's
    constraints: a customer id that is not an integer, a missing name or
    email, a rating that is not an integer from 1 to 5, and a date that is
    given but not a real date."""
    def given(n: str) -> Column:
        return F.col(n).isNotNull() & (F.col(n) != "")

    errors = _errors(
        F.when(int_text_value("customer_id").isNull(),
               _quoted("non-integer customer_id '", F.coalesce(F.col("customer_id"), F.lit("")))),
        F.when(F.col("name").isNull(), F.lit("missing name")),
        F.when(F.col("email").isNull(), F.lit("missing email")),
        F.when(~is_valid_rating_text("rating"),
               _quoted("rating out of range '", F.coalesce(F.col("rating"), F.lit("")))),
        F.when(given("review_date") & date_text_value("review_date").isNull(),
               _quoted("invalid date '", F.col("review_date"))),
        F.when(F.col("comments").isNull(), F.lit("missing comments")),
    )
    return records.withColumn("present", F.lit(True)).withColumn("errors", errors).withColumn(
        "valid", F.size("errors") == 0)


def lenient_web_records(elements: DataFrame, known: DataFrame, seq: Column | None = None) -> DataFrame:
    """Web elements under the lenient profile: an element lacking any of the
    three keys is skipped (present is false); others break the constraints
    when the id or rating does not convert, the rating is outside 1 to 5,
    the comment is not text, or the customer is unknown."""
    df = _with_known(web_fields(elements), known, seq)
    present = F.col("_obj") & F.col("_customer_id").isNotNull() & F.col("_rating").isNotNull() & \
        F.col("_comments").isNotNull()
    raw = {k: F.to_json(F.col(f"_{k}")) for k in FEED_FIELDS}
    errors = _errors(
        F.when(F.col("customer_id").isNull(), _quoted("non-integer customer_id '", raw["customer_id"])),
        F.when(~F.coalesce(F.col("rating").between(1, 5), F.lit(False)),
               _quoted("rating out of range '", raw["rating"])),
        F.when(F.col("_comments_kind") != "STRING", _quoted("comments is not text '", raw["comments"])),
        F.when(F.col("customer_id").isNotNull() & ~F.col("_known"),
               F.concat(F.lit("customer_id "), F.col("customer_id").cast("string"),
                        F.lit(" not in customers table"))),
    )
    return df.withColumn("present", present).withColumn("errors", errors).withColumn(
        "valid", F.size("errors") == 0)


def lenient_external_records(reviews: DataFrame, known: DataFrame, seq: Column | None = None) -> DataFrame:
    """External reviews under the lenient profile: a review whose id or
    rating is empty is skipped (present is false); others break the
    constraints when the id or rating is not an integer, the rating is
    outside 1 to 5, or the customer is unknown."""
    df = (reviews.withColumn("customer_id", int_text_value("_customer_id"))
          .withColumn("rating", int_text_value("_rating").try_cast("int"))
          .withColumn("comments", F.col("_comments")))
    df = _with_known(df, known, seq)
    present = (F.col("_customer_id") != "") & (F.col("_rating") != "")
    errors = _errors(
        F.when(F.col("customer_id").isNull(), _quoted("non-integer customer_id '", F.col("_customer_id"))),
        F.when(~is_valid_rating_text("_rating"), _quoted("rating out of range '", F.col("_rating"))),
        F.when(F.col("customer_id").isNotNull() & ~F.col("_known"),
               F.concat(F.lit("customer_id "), F.col("customer_id").cast("string"),
                        F.lit(" not in customers table"))),
    )
    return df.withColumn("present", present).withColumn("errors", errors).withColumn(
        "valid", F.size("errors") == 0)
