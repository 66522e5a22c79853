"""A plain-Python, record-by-record model of the feed import.

It walks deliveries and records in load order with dictionaries, the way a
single-process loader would, and is used only to check the Spark import.
Case- and accent-insensitive comparison is modelled by decomposing, dropping
combining marks and lower-casing.
"""

from __future__ import annotations

import csv
import datetime
import io
import json
import re
import unicodedata
import xml.etree.ElementTree as ET

SURVEY_FIELDS = ("customer_id", "name", "email", "region", "rating", "comments", "review_date")
INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
EMAIL_RE = re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower()


def int_text(s):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s.strip())
    return v if INT64[0] <= v <= INT64[1] else None


def valid_rating_text(s):
    v = int_text(s)
    return v is not None and 1 <= v <= 5


def date_text(s):
    if s is None:
        return None
    t = s.strip()
    if not DATE_RE.match(t):
        return None
    y, m, d = (int(x) for x in t.split("-"))
    if y < 1:
        return None
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def valid_email(s):
    return bool(EMAIL_RE.match(s.strip()))


def csv_records(body):
    rows = list(csv.reader(io.StringIO(body, newline="")))
    if not rows:
        return [], []
    header = rows[0]
    out, pos = [], 1
    for row in rows[1:]:
        if row == []:
            continue
        pos += 1
        rec = {}
        for i, name in enumerate(header):
            rec[name] = row[i] if i < len(row) else None
        out.append((pos, rec))
    return header, out


def survey_errors(rec):
    errs = []
    for f in SURVEY_FIELDS:
        v = rec.get(f)
        if v is None or v.strip() == "":
            errs.append(f"empty field '{f}'")
    e, r, d, c = rec.get("email"), rec.get("rating"), rec.get("review_date"), rec.get("customer_id")
    if e and not valid_email(e):
        errs.append(f"invalid email '{e}'")
    if r and not valid_rating_text(r):
        errs.append(f"rating out of range '{r}'")
    if d and date_text(d) is None:
        errs.append(f"invalid date '{d}'")
    if c and int_text(c) is None:
        errs.append(f"non-integer customer_id '{c}'")
    return errs


def json_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if INT64[0] <= v <= INT64[1] else None
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        i = int(v)
        return i if INT64[0] <= i <= INT64[1] else None
    if isinstance(v, str):
        return int_text(v)
    return None


def web_reasons(rec, customers):
    """Reason kinds (quoted values left out) and the converted id."""
    if not isinstance(rec, dict):
        return ["record is not a JSON object"], None
    errs = []

    def empty(k):
        return isinstance(rec.get(k), str) and rec[k].strip() == ""

    for k in ("customer_id", "rating", "comments"):
        if k not in rec or empty(k):
            errs.append(f"missing/empty key '{k}'")
    rating = json_int(rec.get("rating")) if "rating" in rec else None
    if "rating" in rec and not (rating is not None and 1 <= rating <= 5):
        errs.append("rating out of range")
    if "comments" in rec and not empty("comments") and not isinstance(rec["comments"], str):
        errs.append("comments is not text")
    cid = json_int(rec.get("customer_id")) if "customer_id" in rec else None
    if "customer_id" in rec and not empty("customer_id") and cid is None:
        errs.append("non-integer customer_id")
    if cid is not None and cid not in customers:
        errs.append(f"customer_id {cid} not in customers table")
    return errs, cid


def parse_json(body):
    def bad(name):
        raise ValueError(name)

    try:
        v = json.loads(body, parse_constant=bad)
    except ValueError:
        return "parse error", None
    if not isinstance(v, list):
        return "not an array", None
    return None, v


def parse_xml(body):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "parse error", None
    return None, [tuple(r.findtext(n, default="") for n in ("customer_id", "rating", "comments"))
                  for r in root.findall("review")]


def utc_day(ts: datetime.datetime):
    if ts.tzinfo is not None:
        ts = ts.astimezone(datetime.timezone.utc)
    return ts.date()


def run(landing, customers_rows, reviews_rows, feeds=("survey", "web", "external")):
    """landing: feed -> list of (file, received_at, body).  Returns a dict of
    stats per feed, added customers, inserted reviews and reject keys."""
    customers = {c[0]: c for c in customers_rows}
    emails = {fold(c[2].strip()) for c in customers_rows if c[2] is not None}
    keys = {(r[1], fold(r[6]), fold(r[4].strip()) if r[4] is not None else None) for r in reviews_rows}
    stats, added, inserted, rejects, errors = {}, [], [], [], {}
    for feed in feeds:
        st = dict(total=0, customers_inserted=0, reviews_inserted=0, skipped_validation=0, skipped_duplicate=0)
        stats[feed] = st
        for file, ts, body in sorted(set(landing.get(feed, [])), key=lambda d: (d[1], d[0])):
            records = []
            if feed == "survey":
                header, recs = csv_records(body)
                if not set(SURVEY_FIELDS).issubset(header):
                    rejects.append((feed, file, ts, None, "ERROR"))
                    continue
                for pos, rec in recs:
                    records.append((pos, rec))
            elif feed == "web":
                reason, items = parse_json(body)
                if reason:
                    rejects.append((feed, file, ts, None, "ERROR"))
                    continue
                records = list(enumerate(items, start=1))
            else:
                reason, items = parse_xml(body)
                if reason:
                    rejects.append((feed, file, ts, None, "ERROR"))
                    continue
                records = list(enumerate(items, start=1))
            for pos, rec in records:
                st["total"] += 1
                if feed == "survey":
                    errs = survey_errors(rec)
                    if not errs:
                        cid = int_text(rec["customer_id"])
                        ek = fold(rec["email"].strip())
                        if cid not in customers and ek not in emails:
                            row = (cid, rec["name"].strip(), rec["email"].strip(), rec["region"].strip())
                            customers[cid] = row
                            emails.add(ek)
                            added.append(row)
                            st["customers_inserted"] += 1
                        if cid not in customers:
                            errs = [f"customer_id {cid} not in customers table"]
                    if not errs:
                        comment = rec["comments"].strip()
                        new = (cid, 1, int_text(rec["rating"]), comment, date_text(rec["review_date"]), "survey")
                elif feed == "web":
                    errs, cid = web_reasons(rec, customers)
                    if not errs:
                        comment = rec["comments"].strip()
                        new = (cid, 2, json_int(rec["rating"]), comment, utc_day(ts), "web")
                else:
                    c, r, m = (x.strip() for x in rec)
                    errs = []
                    if c == "":
                        errs.append("missing <customer_id>")
                    if r == "":
                        errs.append("missing <rating>")
                    if r != "" and not valid_rating_text(r):
                        errs.append(f"rating out of range '{r}'")
                    cid = int_text(c)
                    if c != "" and cid is None:
                        errs.append(f"non-integer customer_id '{c}'")
                    if cid is not None and cid not in customers:
                        errs.append(f"customer_id {cid} not in customers table")
                    if not errs:
                        comment = m
                        new = (cid, 3, int_text(r), comment, utc_day(ts), "external")
                if errs:
                    st["skipped_validation"] += 1
                    rejects.append((feed, file, ts, pos, "WARNING"))
                    errors[(feed, file, ts, pos)] = errs
                    continue
                key = (cid, feed, fold(comment))
                if key in keys:
                    st["skipped_duplicate"] += 1
                    continue
                keys.add(key)
                inserted.append(new)
                st["reviews_inserted"] += 1
    return dict(stats=stats, added=added, inserted=inserted, rejects=rejects, errors=errors)
