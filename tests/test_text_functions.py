"""Text and numeric expressions: exact edge cases and a property test against plain Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intakeflow.functions import numbers, text

STRIP_CASES = [
    ("José", "Jos"),
    ("José", "Jose"),
    ("李明", ""),
    ("O’Neil", "ONeil"),
    ("a\U0001F600b", "ab"),
    (" Ann\t", " Ann\t"),
    ("", ""),
    (None, None),
]

TIDY_CASES = [
    (" Jr. ", "jr."),
    ("", None),
    ("   ", None),
    (" null ", None),
    ("null", None),
    ("NULL", "null"),
    ("\tJr.", "\tjr."),
    (" Jr.", " jr."),
    ("Ⅲ", "ⅲ"),
    ("III", "iii"),
    (None, None),
]


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_strip_non_ascii_cases(spark):
    values = [v for v, _ in STRIP_CASES]
    assert _apply(spark, values, text.strip_non_ascii) == [o for _, o in STRIP_CASES]


def test_trim_to_null_cases(spark):
    values = [v for v, _ in TIDY_CASES]
    assert _apply(spark, values, text.trim_to_null) == [o for _, o in TIDY_CASES]


def test_trim_to_null_is_not_idempotent(spark):
    once = _apply(spark, ["NULL"], text.trim_to_null)
    assert once == ["null"]
    assert _apply(spark, once, text.trim_to_null) == [None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_strip_non_ascii_matches_python(spark, values):
    got = _apply(spark, values, text.strip_non_ascii)
    want = ["".join(ch for ch in v if ord(ch) < 128) for v in values]
    assert got == want
    assert _apply(spark, got, text.strip_non_ascii) == got


def test_patient_key(spark):
    got = _apply(spark, [" ABC-1 ", "abc-1", "", "   ", None, "\tX"], text.patient_key)
    assert got == ["abc-1", "abc-1", None, None, None, "\tx"]


def test_non_ascii_count_counts_code_points(spark):
    assert _apply(spark, ["a\U0001F600b", "Müller", "plain", None], text.non_ascii_count)[:3] == [1, 1, 0]


def test_parse_long(spark):
    values = ["02134", " 42 ", "+7", "-0", "12345.0", "01234-5678", "N/A", "", "99999999999999999999", "\t5", None]
    assert _apply(spark, values, numbers.parse_long) == [2134, 42, 7, 0, None, None, None, None, None, None, None]


def test_parse_double(spark):
    values = ["999.0", "42.1234d", "1,234.56", "1.235e+04", "-5", ".5", "5.", " 3.25 ", "e5", "", None]
    want = [999.0, None, None, 12350.0, -5.0, 0.5, 5.0, 3.25, None, None, None]
    assert _apply(spark, values, numbers.parse_double) == want


def test_value_rank_does_not_trim(spark):
    ranks = _apply(spark, ["12", " 12", "1.5", "1.5d", "abc", None, "99999999999999999999"], numbers.value_rank)
    assert ranks == [1, 3, 2, 3, 3, None, 2]
