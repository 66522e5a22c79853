"""Take single records out of delivered files and leave the rest of the text as it is.

A record is named by its position, as the splitters of `feeds` number them; external
reviews are numbered here by their opening tags, at any depth.  Files must have passed
the whole-file checks.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from collections.abc import Iterator
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewlake.sources import feeds

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CUSTOMERS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("position", T.LongType()),
    T.StructField("customer_id", T.StringType()),
])
_BETWEEN = re.compile(r"[ \t\n\r,]*")


def without_csv_records(body: str, positions: set[int]) -> str:
    csv.field_size_limit(sys.maxsize)
    lines, kept, position = [], [], 0

    def read():
        for line in io.StringIO(body, newline=""):
            lines.append(line)
            yield line

    for row in csv.reader(read()):
        position += bool(row) or not position
        if not row or position not in positions:
            kept += lines
        lines.clear()
    return "".join(kept)


def without_json_elements(body: str, positions: set[int]) -> str:
    decoder, kept, position = json.JSONDecoder(parse_int=str), [], 0
    at = _BETWEEN.match(body, body.index("[") + 1).end()
    while body[at] != "]":
        _, end = decoder.raw_decode(body, at)
        position += 1
        if position not in positions:
            kept.append(body[at:end])
        at = _BETWEEN.match(body, end).end()
    return f"[{', '.join(kept)}]"


def xml_review_spans(body: str) -> list[tuple[int, int, str]]:
    """First and last byte and customer_id text of every review, by opening tag."""
    data = body.encode()
    parser = expat.ParserCreate("utf-8", "}")
    open_tags, reviews, text = [], [], None

    def start(tag, _):
        nonlocal text
        text = None
        parent = open_tags[-1] if open_tags else None
        if tag == "customer_id" and parent and parent[0] == "review" and parent[1][2] is None:
            text = parent[1][2] = []
        own = [parser.CurrentByteIndex, 0, None]
        if tag == "review":
            reviews.append(own)
        open_tags.append((tag, own))

    def end(tag):
        nonlocal text
        text = None
        own = open_tags.pop()[1]
        if tag == "review":
            own[1] = data.find(b">", parser.CurrentByteIndex) + 1

    def characters(part):
        if text is not None:
            text.append(part)

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    parser.Parse(data, True)
    return [(first, last, "".join(own or [])) for first, last, own in reviews]


def without_xml_reviews(body: str, positions: set[int]) -> str:
    """A review inside a removed one goes with it."""
    data, kept, at = body.encode(), [], 0
    for position, (first, last, _) in enumerate(xml_review_spans(body), start=1):
        if position in positions and first >= at:
            kept.append(data[at:first])
            at = last
    return b"".join([*kept, data[at:]]).decode()


TRIMMERS = {"survey": without_csv_records, "web": without_json_elements, "external": without_xml_reviews}


def _customers(body: str) -> Iterator[tuple[int, str]]:
    try:
        reviews = xml_review_spans(body)
    except expat.ExpatError:
        return
    for position, (_, _, text) in enumerate(reviews, start=1):
        yield position, text


def review_customers(deliveries: DataFrame) -> DataFrame:
    """(file, received_at, position, customer_id text) of all reviews in well-formed external files."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return feeds.record_frames(batches, _customers, CUSTOMERS.names)

    return feeds.map_deliveries(deliveries.select("file", "received_at", "body"), read, CUSTOMERS)


def without_records(landing: DataFrame, feed: str) -> DataFrame:
    """The landing table without the records that its column `positions` lists."""
    trim = TRIMMERS[feed]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(body=[trim(b, set(p)) for b, p in zip(pdf["body"], pdf["positions"])])

    untouched = landing.where("positions IS NULL").select("file", "received_at", "body")
    return untouched.union(feeds.map_deliveries(
        landing.where("positions IS NOT NULL").select("file", "received_at", "body", "positions"), cut, untouched.schema))
