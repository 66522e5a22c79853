"""Column expressions against plain-Python definitions on generated input."""

from __future__ import annotations

import unicodedata
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.functions.checks import date_text_value, int_text_value, is_valid_email
from reviewlake.functions.ratings import mean_2dp, pct_1dp
from reviewlake.functions.text import fold, strip


def _half_up(x: Fraction, places: int) -> float:
    scale = 10 ** places
    q = abs(x) * scale
    n = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return (n if x >= 0 else -n) / scale


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=-1, max_value=10), min_size=1, max_size=40), min_size=1,
                max_size=8))
def test_mean_and_percentage_round_exactly(spark, groups):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, r int")
    got = {r["g"]: (r["mean"], r["pct"]) for r in df.groupBy("g").agg(
        mean_2dp(F.sum("r"), F.count("r")).alias("mean"),
        pct_1dp(F.count(F.when(F.col("r") >= 4, 1)), F.count("r")).alias("pct")).collect()}
    for g, vals in enumerate(groups):
        mean = _half_up(Fraction(sum(vals), len(vals)), 2)
        pct = _half_up(Fraction(100 * sum(1 for v in vals if v >= 4), len(vals)), 1)
        assert got[g] == (mean, pct)


def test_mean_of_3995_is_4(spark):
    df = spark.createDataFrame([(4,)] * 199 + [(3,)], "r int")
    assert df.agg(mean_2dp(F.sum("r"), F.count("r"))).first()[0] == 4.0


def _py_fold(s: str) -> str:
    decomposed = unicodedata.normalize("NFD", s.lower())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


LATIN = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F, blacklist_categories=("Cs",)),
                max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(LATIN, min_size=1, max_size=20))
def test_fold_matches_decompose_and_drop_marks(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fold("t")).collect()]
    assert got == [_py_fold(t) for t in texts]


def test_fold_treats_combining_and_precomposed_alike(spark):
    df = spark.createDataFrame([("Café",), ("CAFÉ",), ("café ",)], "t string")
    keys = [r[0] for r in df.select(fold("t")).collect()]
    assert keys == ["cafe", "cafe", "cafe "]


def test_fold_looks_up_letters_only_in_text_that_has_accents(spark):
    df = spark.createDataFrame([("PLAIN",), ("İé",), (None,), ("",)], "t string").select(fold("t").alias("k"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "octet_length" in plan and plan.index("octet_length") < plan.index("translate(")
    assert [r["k"] for r in df.collect()] == ["plain", "ie", None, ""]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip("t")).collect()] == [t.strip() for t in texts]


def test_field_checks(spark):
    values = [" 4 ", "+4", "04", "4.0", "٤", "0_4", "", "-0", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(int_text_value("v")).collect()]
    assert got == [4, 4, 4, None, None, None, None, 0, None]
    dates = ["2024-1-5", " 2024-01-05 ", "2024-02-30", "2024", "0000-01-01", "2024/03/05", "05/03/2024"]
    df = spark.createDataFrame([(v,) for v in dates], "v string")
    got = [r[0] for r in df.select(date_text_value("v")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-01-05", "2024-01-05", None, None, None, None, None]
    emails = ["a@b.co", " a@b.co ", "a@b", "a b@c.d", "a@@b.c", "@b.c"]
    df = spark.createDataFrame([(v,) for v in emails], "v string")
    assert [r[0] for r in df.select(is_valid_email("v")).collect()] == [True, True, False, False, False, False]
