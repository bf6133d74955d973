"""The shared column expressions on edge values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradelens.functions import (
    clamp_scale, min_upper, positive_log10, ratio, rounded_ratio, starts_with_any)


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_ratio_is_null_for_zero_or_null_denominators(spark):
    got = values(spark, [(1, 2), (1, 0), (None, 2), (1, None), (0, 5)], "a bigint, b bigint",
                 ratio(F.col("a"), F.col("b")))
    assert got == [0.5, None, None, None, 0.0]


def test_rounding_is_half_away_from_zero_on_the_decimal_value(spark):
    got = values(spark, [(1005, 1000), (-1005, 1000), (2, 3), (1, 8)], "a bigint, b bigint",
                 rounded_ratio(F.col("a"), F.col("b"), 2))
    assert got == [1.01, -1.01, 0.67, 0.13]


def test_log_of_non_positive_values_is_null(spark):
    got = values(spark, [(1000,), (0,), (-5,), (None,), (2,)], "x bigint", positive_log10(F.col("x")))
    assert got == [3.0, None, None, None, 0.30103]


def test_clamp_scale_ends_and_null(spark):
    got = values(spark, [(0.05,), (0.1,), (1.55,), (3.0,), (7.0,), (None,)], "x double",
                 clamp_scale(F.col("x"), 0.1, 3))
    assert got == [0.0, 0.0, 0.5, 1.0, 1.0, None]


def test_prefix_match_on_text_codes(spark):
    rows = [("701234",), ("812345",), ("170000",), (None,), ("",)]
    got = values(spark, rows, "c string", starts_with_any(F.col("c"), ["7", "8"]))
    assert got == [True, True, False, None, False]
    assert values(spark, rows, "c string", starts_with_any(F.col("c"), [])) == [False] * 5


def test_min_upper_skips_nulls(spark):
    df = spark.createDataFrame([("g", "bra"), ("g", None), ("g", "BRB"), ("h", None)], "k string, c string")
    got = {r.k: r.m for r in df.groupBy("k").agg(min_upper(F.col("c")).alias("m")).collect()}
    assert got == {"g": "BRA", "h": None}
