"""Exact rounding, year and date parsing, labels and name normal forms."""

import datetime
from fractions import Fraction

from pyspark.sql import functions as F

from starlens.functions.columns import (
    date_from_text, decade, int_from_text, mapped_value, name_normal_form, null_if_missing,
    ratio_half_even, ratio_half_up)


def half_up(n, d, factor=100):
    q = Fraction(factor * n, d)
    units = (abs(q) * 10 + Fraction(1, 2)).__floor__()
    return (units if q >= 0 else -units) / 10


def half_even(n, d, factor=100):
    return float(round(Fraction(factor * n, d), 1))


def test_rounding_matches_exact_fractions(spark):
    pairs = [(n, d) for d in range(1, 90) for n in range(0, d + 1)]
    pairs += [(1, 16), (1, 80), (23, 80), (1333, 4000), (2**40 + 1, 2**41), (-133, 4), (-5, 8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", ratio_half_up("n", "d").alias("u"), ratio_half_up("n", "d", 1).alias("m"),
                    ratio_half_even("n", "d").alias("e")).collect()
    for r in got:
        assert r.u == half_up(r.n, r.d), (r.n, r.d)
        assert r.m == half_up(r.n, r.d, 1), (r.n, r.d)
        if r.n >= 0:
            assert r.e == half_even(r.n, r.d), (r.n, r.d)


def test_zero_denominator_is_null(spark):
    r = spark.createDataFrame([(0, 0)], "n long, d long").select(
        ratio_half_up("n", "d").alias("u"), ratio_half_even("n", "d").alias("e")).collect()[0]
    assert r.u is None and r.e is None


def test_text_parsing(spark):
    texts = ["1950", "1950.0", "1950.00", "-12", "01950", " 1950", "1950 ", "1950.5", "1e3", "", None,
             "99999999999", "2147483647", "-", "+5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(int_from_text("t").alias("v")).collect()]
    assert got == [1950, 1950, 1950, -12, 1950, None, None, None, None, None, None, None, 2147483647, None, None]
    dates = ["1950-01-05", "1950-1-5", "1931-02-30", "unknown", "03/04/1950", "01950-01-05", "1950-01-05 ",
             "2000-02-29", "1900-02-29", "1950-001-05"]
    df = spark.createDataFrame([(t,) for t in dates], "t string")
    got = [r.v for r in df.select(date_from_text("t").alias("v")).collect()]
    assert got == [datetime.date(1950, 1, 5), datetime.date(1950, 1, 5), None, None, None, None, None,
                   datetime.date(2000, 2, 29), None, None]


def test_missing_tokens_are_exact(spark):
    texts = ["NA", "Na", " NA", "na", "", "N/A", "nan", "NaN", "None", "null", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(null_if_missing("t").alias("v")).collect()]
    assert got == [None, "Na", " NA", "na", None, None, None, None, None, None, "x"]


def test_decade_and_colour(spark):
    df = spark.createDataFrame([(1987, "Black"), (1930, "black"), (2009, None)], "y int, e string")
    got = df.select(decade("y").alias("d"), mapped_value("e", {"Black": "#2c7bb6"}, "gray").alias("c")).collect()
    assert [(r.d, r.c) for r in got] == [(1980, "#2c7bb6"), (1930, "gray"), (2000, "gray")]


def test_name_normal_form(spark):
    # made-up names with case, spacing and compatibility-form variants
    names = ["Ana  Lima", " ana lima ", "ANA\tLIMA", "Ａｎａ Lima", "Straße", "STRASSE", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.v for r in df.select(name_normal_form(F.col("n")).alias("v")).collect()]
    assert got == ["ana lima"] * 4 + ["strasse", "strasse", None]


def test_nan_to_null_only_touches_floating_columns(spark):
    from starlens.operators.clean import nan_to_null_columns
    df = spark.createDataFrame([(float("nan"), "NaN"), (1950.0, "x"), (None, None)], "y double, t string")
    got = nan_to_null_columns(df, ["y", "t"]).collect()
    assert [(r.y, r.t) for r in got] == [(None, "NaN"), (1950.0, "x"), (None, None)]
