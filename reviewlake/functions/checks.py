"""Field checks of the feed rules, as Spark column predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.functions.text import WHITESPACE_CLASS, strip

_WS = f"[{WHITESPACE_CLASS}]"
# Integer text: optional surrounding white space, a sign, ASCII digits.
INT_TEXT = f"^{_WS}*[+-]?[0-9]+{_WS}*$"
# Email: non-white-space text, one @, a domain with an inner dot.
EMAIL_TEXT = f"^[^@{WHITESPACE_CLASS}]+@[^@{WHITESPACE_CLASS}]+\\.[^@{WHITESPACE_CLASS}]+$"
# Date text: four-digit year, one- or two-digit month and day.
DATE_TEXT = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text_value(c: str | Column) -> Column:
    """The integer written in the text (white space and sign allowed), else NULL."""
    raw = _col(c)
    return F.when(raw.rlike(INT_TEXT), strip(raw).try_cast("bigint"))


def is_int_text(c: str | Column) -> Column:
    return int_text_value(c).isNotNull()


def is_valid_rating_text(c: str | Column) -> Column:
    """An integer from 1 to 5 written as text; false for NULL."""
    v = int_text_value(c)
    return F.coalesce(v.between(1, 5), F.lit(False))


def is_valid_email(c: str | Column) -> Column:
    """The stripped value is `local@domain.tld` without white space; false for NULL."""
    return F.coalesce(strip(_col(c)).rlike(EMAIL_TEXT), F.lit(False))


def date_text_value(c: str | Column) -> Column:
    """The real date written as yyyy-m-d (year from 0001) in the stripped text, else NULL."""
    s = strip(_col(c))
    d = F.try_to_date(s, "yyyy-M-d")
    return F.when(s.rlike(DATE_TEXT) & (F.substring(s, 1, 4) != "0000"), d)


def is_valid_date(c: str | Column) -> Column:
    return date_text_value(c).isNotNull()


def blank(c: str | Column) -> Column:
    """Absent (NULL) or empty after stripping."""
    return F.coalesce(strip(_col(c)) == "", F.lit(True))
