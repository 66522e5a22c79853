"""Rating expressions: exact half-up rounding, sentiment, labels, counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word label of each rating value in the labelled distribution.
RATING_LABELS = {1: "Very Bad", 2: "Bad", 3: "Average", 4: "Good", 5: "Excellent"}
UNKNOWN_LABEL = "?"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_2dp(total: str | Column, n: str | Column) -> Column:
    """Mean total/n rounded half away from zero to 2 places, exactly.

    Works on the integer sum and count, so no floating-point error can move
    a value across a rounding boundary (3.995 becomes 4.0).  NULL when n is 0.
    """
    s, m = _col(total).cast("bigint"), _col(n).cast("bigint")
    scaled = F.signum(s).cast("bigint") * _intdiv(F.abs(s) * 200 + m, F.when(m > 0, m * 2))
    return (scaled / F.lit(100)).cast("double")


def mean_1dp(total: str | Column, n: str | Column) -> Column:
    """Mean of non-negative values rounded half up to 1 place, exactly; NULL when n is 0."""
    s, m = _col(total).cast("bigint"), _col(n).cast("bigint")
    return (_intdiv(s * 20 + m, F.when(m > 0, m * 2)) / F.lit(10)).cast("double")


def pct_1dp(k: str | Column, n: str | Column) -> Column:
    """k * 100 / n rounded half up to 1 place, exactly; NULL when n is 0."""
    kk, nn = _col(k).cast("bigint"), _col(n).cast("bigint")
    return (_intdiv(kk * 2000 + nn, F.when(nn > 0, nn * 2)) / F.lit(10)).cast("double")


def _intdiv(a: Column, b: Column) -> Column:
    """Exact integral division of non-negative bigint a by positive bigint b
    (NULL when b is NULL)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def sentiment(rating: str | Column) -> Column:
    """Positive for >= 4, Neutral for 3, Negative otherwise (NULL included)."""
    r = _col(rating)
    return F.when(r >= 4, "Positive").when(r == 3, "Neutral").otherwise("Negative")


def count_when(cond: Column) -> Column:
    """Number of rows where `cond` is true (0 on empty input)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_when(cond: Column) -> Column:
    """SUM(CASE WHEN cond THEN 1 ELSE 0 END): NULL on empty input."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def rating_label(rating: str | Column) -> Column:
    r = _col(rating)
    expr = None
    for value, label in RATING_LABELS.items():
        expr = F.when(r == value, label) if expr is None else expr.when(r == value, label)
    return expr.otherwise(UNKNOWN_LABEL)
