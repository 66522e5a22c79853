"""Delivered feed files: reading them and splitting each file into records.

A delivery is one row (file, received_at, body) of a landing table, or one
file on disk read with `read_feed_files`.  Exactly repeated landing rows are
one delivery.

Splitting a file into records is the only step that runs Python: one call
per delivered file inside `applyInArrow`, using the standard library's CSV,
JSON and XML parsers so that quoting, strict JSON and XML well-formedness
follow the formats exactly.  The helpers emit flat rows of raw text; all
checks, conversions, joins and de-duplication happen afterwards in Spark.

Each split emits one file row (position 0) carrying whether the file could
be parsed and why not, followed by its record rows (positions from 1).
"""

from __future__ import annotations

import csv
import io
import json
import math
import re
import sys
from collections import deque
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlake.schemas import LANDING

SURVEY_FIELDS = ("customer_id", "name", "email", "region", "rating", "comments", "review_date")
FEED_FIELDS = ("customer_id", "rating", "comments")
# Feed name, landing table and default product of each feed, in load order.
FEEDS = (("survey", "survey_files", 1), ("web", "web_files", 2), ("external", "xml_files", 3))
FEED_RANK = {name: rank for rank, (name, _, _) in enumerate(FEEDS)}
DEFAULT_PRODUCT = {name: product for name, _, product in FEEDS}

# The splitters run in Python workers; shipping this module's functions by
# value means executors need no installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIVERY = ("file", "received_at")
FRAME_ROWS = 10_000
PART_BYTES = 1 << 20
XML_STEP = 1 << 16
PARSE_ERROR = "parse error"
NOT_AN_ARRAY = "not an array"
MISSING_COLUMNS = "missing columns"
LATIN_XML = r"""(?i)^<\?xml[^>]*encoding\s*=\s*["'](iso-8859-1|latin-?1|windows-1252)["']"""


def deliveries(landing: DataFrame) -> DataFrame:
    """One row per delivery: exactly repeated landing rows collapse to one.

    The rows are dealt out by file and time, as `map_deliveries` needs them, so the
    text of the files moves only once."""
    return (landing.select("file", "received_at", "body").repartition(*DELIVERY)
            .dropDuplicates([*DELIVERY, "body"]))


def read_feed_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read raw feed files from storage as deliveries (file, received_at, body).

    Each file is one row with its modification time as the time it arrived.
    Text is UTF-8, or Latin-1 where an XML declaration says so; bytes that are
    not valid UTF-8 become replacement characters, so one bad character costs
    no more than itself.  Files are read whole, one per task slot."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.option("recursiveFileLookup", "true").load(path)
    latin = F.decode(F.substring("content", 1, 200), "ISO-8859-1").rlike(LATIN_XML)
    body = F.when(latin, F.decode("content", "ISO-8859-1")).otherwise(
        F.make_valid_utf8(F.col("content").cast("string")))
    return df.select(F.col("path").alias("file"), F.col("modificationTime").alias("received_at"),
                     body.alias("body")).select(
        *[F.col(f.name).cast(f.dataType) for f in LANDING.fields])


def read_survey_files(spark: SparkSession, path: str) -> DataFrame:
    """Survey CSV files (*.csv) under `path`, one delivery per file."""
    return read_feed_files(spark, path, "*.csv")


def read_web_files(spark: SparkSession, path: str) -> DataFrame:
    """Web JSON files (*.json) under `path`, one delivery per file."""
    return read_feed_files(spark, path, "*.json")


def read_external_files(spark: SparkSession, path: str) -> DataFrame:
    """External XML files (*.xml) under `path`, one delivery per file."""
    return read_feed_files(spark, path, "*.xml")


# --------------------------------------------------------------------------
# per-file splitters (run inside applyInArrow, one call per delivery)

CSV_SPLIT = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("position", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def _csv_rows(body: str):
    """(position, fields) of each CSV record; the first record is position 1.

    Blank lines between records are skipped and not numbered, as a
    dictionary reader over the file does; the first record counts as the
    header whatever it holds."""
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(body, newline=""))
    first = True
    position = 1
    for row in reader:
        if first:
            yield 1, row
            first = False
            continue
        if row == []:
            continue
        position += 1
        yield position, row
    if first:
        yield 1, []


def _csv_records(body: str):
    header = None
    for position, fields in _csv_rows(body):
        header = fields if header is None else header
        yield position, header, fields


def record_frames(batches: Iterator[pd.DataFrame], records, names: list[str]) -> Iterator[pd.DataFrame]:
    """The records of every delivery, in frames of at most `FRAME_ROWS` rows, so
    that a large file is never held as a list of its records.  A delivery without
    records gives no frame."""
    for pdf in batches:
        rows = ((k, *record) for k, body in enumerate(pdf["body"]) for record in records(body or ""))
        while part := list(islice(rows, FRAME_ROWS)):
            k, *columns = map(list, zip(*part))
            yield pd.DataFrame({c: pdf[c].array.take(k) for c in DELIVERY} | dict(zip(names[2:], columns)))


def _few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The deliveries in frames that end once they hold `PART_BYTES` of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("body")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // PART_BYTES)) + 1).tolist(), len(ends)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(begin, end - begin).to_pandas(use_threads=False)


def map_deliveries(deliveries: DataFrame, split, schema: T.StructType) -> DataFrame:
    """What `split` makes of the deliveries.  A worker receives one delivery at a time,
    so its memory depends on the largest file and not on how many files there are."""
    packed = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in split(_few_at_a_time(batches)):
            yield pa.RecordBatch.from_pandas(frame, packed, preserve_index=False, nthreads=1)

    return deliveries.groupBy(*DELIVERY).applyInArrow(run, schema)


def split_csv(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return record_frames(batches, _csv_records, CSV_SPLIT.names)


JSON_SPLIT = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("position", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("element", T.StringType()),
])


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _integer(digits: str):
    """An integer, or its text where it is beyond the range of a double."""
    return int(digits) if len(digits) <= 300 else digits


def _fraction(text: str):
    """A float, or its text where it is beyond the range of a double."""
    value = float(text)
    return value if math.isfinite(value) else text


def _element_text(value) -> str:
    """JSON text of one element; escaped where it holds half a surrogate pair,
    which has no UTF-8 form."""
    text = json.dumps(value, ensure_ascii=False)
    try:
        text.encode()
    except UnicodeEncodeError:
        return json.dumps(value)
    return text


_BLANKS = re.compile(r"[ \t\n\r]*")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_constant=_reject_constant, parse_int=_integer, parse_float=_fraction)


def _json_elements(body: str):
    """The elements of a JSON array, one after another; ValueError as soon as the
    text turns out not to be exactly one strict array."""
    def skip(at: int) -> int:
        return _BLANKS.match(body, at).end()

    decoder = _decoder()
    at = skip(skip(0) + 1)
    more = not body.startswith("]", at)
    while more:
        value, at = decoder.raw_decode(body, at)
        yield value
        at = skip(at)
        more = body.startswith(",", at)
        if more:
            at = skip(at + 1)
    if not body.startswith("]", at) or skip(at + 1) != len(body):
        raise ValueError("not one JSON array")


def _json_fault(body: str) -> str | None:
    """None for an array, 'not an array' for another JSON value and 'parse error'
    for anything that is not exactly one strict JSON value."""
    try:
        if body.startswith("[", _BLANKS.match(body).end()):
            deque(_json_elements(body), maxlen=0)
            return None
        _decoder().decode(body)
    except (ValueError, RecursionError):
        return PARSE_ERROR
    return NOT_AN_ARRAY


def _json_records(body: str):
    """The file row, then the elements.  The text is read twice, since only its end
    tells whether any of its elements count."""
    fault = _json_fault(body)
    yield 0, fault, None
    if fault is None:
        for position, value in enumerate(_json_elements(body), start=1):
            yield position, None, _element_text(value)


def split_json(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return record_frames(batches, _json_records, JSON_SPLIT.names)


XML_SPLIT = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("position", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("comments", T.StringType()),
])


def _xml_reviews(body: str):
    """For every <review> element directly under the root, the own text of the first
    child of each field name ('' when absent or empty), not yet stripped; ParseError
    where the text is not one well-formed document.  Elements are let go once read."""
    parser, depth, root = ElementTree.XMLPullParser(("start", "end")), 0, None
    for begin in range(0, len(body) + 1, XML_STEP):
        parser.feed(body[begin : begin + XML_STEP])
        if begin + XML_STEP > len(body):
            parser.close()
        for event, element in parser.read_events():
            depth += 1 if event == "start" else -1
            root = element if root is None else root
            if event == "end" and depth == 1:
                if element.tag == "review":
                    yield tuple(element.findtext(name, default="") for name in FEED_FIELDS)
                root.clear()


def _xml_records(body: str):
    """The file row, then the reviews; the text is read twice, as for JSON."""
    try:
        deque(_xml_reviews(body), maxlen=0)
    except (ElementTree.ParseError, ValueError):
        yield 0, PARSE_ERROR, None, None, None
        return
    yield 0, None, None, None, None
    for position, fields in enumerate(_xml_reviews(body), start=1):
        yield position, None, *fields


def split_xml(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return record_frames(batches, _xml_records, XML_SPLIT.names)


def split_survey(d: DataFrame) -> DataFrame:
    """CSV records of each survey delivery: (file, received_at, position,
    header, fields); position 1 is the header record itself."""
    return map_deliveries(d, split_csv, CSV_SPLIT)


def split_web(d: DataFrame) -> DataFrame:
    """File rows (position 0, reason) and element rows (position, element JSON)."""
    return map_deliveries(d, split_json, JSON_SPLIT)


def split_external(d: DataFrame) -> DataFrame:
    """File rows (position 0, reason) and review rows (position, raw field texts)."""
    return map_deliveries(d, split_xml, XML_SPLIT)
