"""Shared steps of the operators that cut or drop texts.

Documents are identified inside a job by (doc_id, hash of the text), so rows
that repeat a doc_id with another text stay apart.  A missing doc_id counts as
the largest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST_ID = (1 << 63) - 1
BROADCAST_ROWS = 1_000_000


def row_keys() -> list:
    """Columns _id and _text_key, made from doc_id and text."""
    return [F.coalesce(F.col("doc_id"), F.lit(LAST_ID)).alias("_id"), F.xxhash64("text").alias("_text_key")]


def keyed_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, text, _id, _text_key) of every document, whatever else it has."""
    return documents.select("doc_id", "text", *row_keys())


def with_ranges(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Join each document with all its found ranges: rows of `found` hold
    arrays `starts` and `sizes` for (_id, _text_key)."""
    per_text = found.groupBy("_id", "_text_key").agg(F.flatten(F.collect_list("starts")).alias("starts"),
                                                     F.flatten(F.collect_list("sizes")).alias("sizes"))
    return texts.join(per_text, ["_id", "_text_key"], "left")


def _matching(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents joined with checkpointed (_id, _text_key), by their own keys."""
    keys = keys.select(F.struct("_id", "_text_key").alias("_listed"))
    if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return documents.join(keys, (F.coalesce(documents["doc_id"], F.lit(LAST_ID)) == keys["_listed._id"])
                          & (F.xxhash64(documents["text"]) == keys["_listed._text_key"]), how)


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose (_id, _text_key) is not among the rejected ones,
    with all their columns."""
    return _matching(documents, rejected.select("_id", "_text_key").distinct().checkpoint(), "left_anti")


def without_repeats(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents with one row of each repeated (_id, _text_key)."""
    repeated = repeated.select("_id", "_text_key").distinct().checkpoint()
    if repeated.isEmpty():
        return documents
    again = _matching(documents, repeated, "left_semi").select(F.struct("*").alias("_row"), *row_keys())
    return _matching(documents, repeated, "left_anti").union(again.dropDuplicates(["_id", "_text_key"]).select("_row.*"))
