"""Snippets for writing the DuckDB reference SQL that tests compare the
operators with.  They state the same rules as the Spark expressions."""

from reviewlake.functions.text import WHITESPACE

# The white-space set of `text.strip`, written with chr() so the SQL stays printable.
WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def strip(x: str) -> str:
    return f"trim({x}, {WS_SQL})"


def fold(x: str) -> str:
    """Case- and accent-insensitive key."""
    return f"lower(strip_accents({x}))"


def mean_2dp(s: str, m: str) -> str:
    return (f"CAST(CASE WHEN {m} > 0 THEN sign({s}) * ((abs({s}) * 200 + {m}) // (2 * {m})) / 100 END"
            f" AS DOUBLE)")


def pct_1dp(k: str, n: str) -> str:
    return f"CAST(CASE WHEN {n} > 0 THEN (({k}) * 2000 + {n}) // (2 * {n}) / 10 END AS DOUBLE)"


def sentiment(r: str) -> str:
    return f"CASE WHEN {r} >= 4 THEN 'Positive' WHEN {r} = 3 THEN 'Neutral' ELSE 'Negative' END"


def has(x: str, word: str) -> str:
    return f"contains(lower({x}), '{word}')"


def complaint_type(x: str) -> str:
    from reviewlake.functions.text import AVERAGE_LABEL, COMPLAINT_ORDER
    arms = " ".join(
        f"WHEN {has(x, w)} THEN '{AVERAGE_LABEL if w == 'average' else w}'" for w in COMPLAINT_ORDER)
    return f"CASE {arms} END"
