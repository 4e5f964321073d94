"""Column helpers on odd text, checked against expected values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from recenseo.functions import (
    as_code,
    blank_to_null,
    composite_key,
    or_default,
    parse_count,
    parse_decimal,
    round_to,
    safe_ratio,
)


def _values(spark, column, items, dtype="string"):
    df = spark.createDataFrame([(v,) for v in items], f"v {dtype}")
    return [r[0] for r in df.select(column(F.col("v")).alias("out")).collect()]


def test_parse_count(spark):
    items = ["12", "-3", "+5", "12.0", "12.5", "-12.5", "1e2", "X", "", None, "1.234,5", "-", "abc", "0"]
    expected = [12, -3, 5, 12, 13, -13, 100, None, None, None, None, None, None, 0]
    assert _values(spark, parse_count, items) == expected


def test_parse_decimal(spark):
    items = ["2845,17", "1.234", "1.234,5", "X", "", None, "-0,5", "1e3", "inf", "NaN", "1.5d", "10,5"]
    expected = [2845.17, 1.234, None, None, None, None, -0.5, 1000.0, None, None, None, 10.5]
    assert _values(spark, parse_decimal, items) == expected


def test_round_to_halves_away_from_zero_on_the_scaled_double(spark):
    items = [1.005, 0.125, -0.125, 2.675, 0.5, None, 12.344999]
    assert _values(spark, lambda c: round_to(c, 2), items, "double") == [1.0, 0.13, -0.13, 2.68, 0.5, None, 12.34]
    assert _values(spark, lambda c: round_to(c, 0), [2.5, -2.5, 0.49999999999999994], "double") == [3.0, -3.0, 0.0]


def test_blank_handling_keeps_whitespace(spark):
    assert _values(spark, blank_to_null, ["", " ", "a", None]) == [None, " ", "a", None]
    assert _values(spark, lambda c: or_default(c, "SEM"), ["", " ", "a", None]) == ["SEM", " ", "a", "SEM"]


def test_composite_key_and_codes(spark):
    df = spark.createDataFrame([("B1", "R1"), ("B2", None)], "b string, r string")
    got = [r[0] for r in df.select(composite_key(or_default("b", "SEM_BAIRRO"), or_default("r", "SEM_REGIONAL"))).collect()]
    assert got == ["B1|R1", "B2|SEM_REGIONAL"]
    assert spark.range(1).select(as_code(3106200)).first()[0] == "3106200"


def test_safe_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 2.0), (None, 1.0), (3, None)], "a long, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, 0.5, None, None]
