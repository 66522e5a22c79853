"""Text expressions: stripping, case- and accent-insensitive keys, keywords."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes (str.isspace()), which is how
# the feeds' fields are stripped: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, NEL, no-break space, ogham space mark,
# U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    "           "
    "    　"
)

# The same set as a regular-expression character class body.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# Accents written as separate code points, removed by `fold`.  They belong to no
# script of their own; vowel signs of Indic or Thai words do, and stay.
MARKS = r"[\p{M}&&\p{IsInherited}]+"

# Complaint words in the order that decides a review's complaint type.
COMPLAINT_ORDER = ("damaged", "late", "defective", "broken", "poor", "slow", "average")
# The six keywords counted per category (the list without 'average').
COMPLAINT_KEYWORDS = ("damaged", "late", "defective", "broken", "poor", "slow")
# Label used for the 'average' complaint type.
AVERAGE_LABEL = "average quality"
# Topic words and keyword groups of the topic report.
TOPIC_WORDS = ("delivery", "quality", "service", "price")
POSITIVE_WORDS = ("excellent", "great", "good")
NEGATIVE_WORDS = ("late", "poor", "average")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (Python `str.strip` semantics)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines stay."""
    return F.btrim(_col(c), F.lit(" "))


def _is_accent(mark: str) -> bool:
    return unicodedata.name(mark, "").startswith("COMBINING ") or 0x64B <= ord(mark) <= 0x655


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Precomposed letters and their base letters, built from the Unicode
    canonical decompositions: every code point of the Basic Multilingual
    Plane whose decomposition is one base character followed only by accents."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if parts != ch and not unicodedata.category(parts[0]).startswith("M") and all(
                _is_accent(x) for x in parts[1:]):
            src.append(ch)
            dst.append(parts[0])
    return "".join(src), "".join(dst)


def fold(c: str | Column) -> Column:
    """Case- and accent-insensitive key of a text value.

    Lower-cases, replaces precomposed letters by their base letter and drops
    combining accents, so 'Web' and 'web', 'Éast' and 'East', and 'Café' in
    precomposed or combining form all give one key; leading and trailing
    spaces still make values differ.  The key is a plain string, so Spark
    groups and joins on it with hash aggregates and hash joins.  Labels come
    from the original values (see `group_label`).
    """
    src, dst = accent_table()
    low = F.lower(_col(c))
    # Text of single-byte characters has no accents, and looking each one up takes long.
    return F.when(F.octet_length(low) == F.length(low), low).otherwise(
        F.regexp_replace(F.translate(low, src, dst), MARKS, ""))


def group_label(c: str | Column) -> Column:
    """Label of a folded group: its smallest member in code-point order."""
    return F.min(_col(c))


def mentions(c: str | Column, word: str) -> Column:
    """True when the lower-cased text contains `word` as a literal substring.

    NULL text gives NULL, which counts as no mention in conditional sums.
    """
    return F.lower(_col(c)).contains(F.lit(word))


def mentions_any(c: str | Column, words: Sequence[str]) -> Column:
    low = F.lower(_col(c))
    out = None
    for w in words:
        term = low.contains(F.lit(w))
        out = term if out is None else (out | term)
    return out


def complaint_type(c: str | Column) -> Column:
    """First complaint word found in the lower-cased text, NULL when none."""
    low = F.lower(_col(c))
    expr = None
    for w in COMPLAINT_ORDER:
        label = AVERAGE_LABEL if w == "average" else w
        cond = low.contains(F.lit(w))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
