"""Schemas of the stored tables and of the outputs shared by several operators."""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("region", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comments", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("source", T.StringType()),
])

RAW_WEB_FEEDBACK = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

RAW_XML_REVIEWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comments", T.StringType()),
])

LANDING = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("position", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
])

STATS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("customers_inserted", T.LongType()),
    T.StructField("reviews_inserted", T.LongType()),
    T.StructField("skipped_validation", T.LongType()),
    T.StructField("skipped_duplicate", T.LongType()),
])

STORE_TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "raw_web_feedback": RAW_WEB_FEEDBACK,
    "raw_xml_reviews": RAW_XML_REVIEWS,
}

LANDING_TABLES = {"survey": "survey_files", "web": "web_files", "external": "xml_files"}
