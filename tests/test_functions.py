"""Column rules on hand-built values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    approximate_date_flag,
    decade_label,
    generic_category_flag,
    non_negative,
    normalize_text,
    null_outside,
    null_sentinels,
    parse_date,
    period_label,
    placeholder_flag,
    round_ratio,
    strict_number,
    surrogate_key,
    value_band,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    got = _one(spark, ["  a   b ", "\ta", "   ", None, "x  y", "A\n\nB"], normalize_text)
    assert got == ["a b", " a", "", None, "x  y", "A B"]


def test_strict_number_accepts_plain_decimals_only(spark):
    good = _one(spark, ["7", "0.25", "-1.5", "0012.50"], strict_number)
    assert good == [7.0, 0.25, -1.5, 12.5]
    bad = _one(spark, [" 2.5", "1e3", ".5", "5.", "+1", "1,5", "NaN", "N/A", "tbd", "1.5\n", ""], strict_number)
    assert bad == [None] * 11


def test_range_rules(spark):
    assert _one(spark, [0.0, 10.0, 10.1, -0.1, None], lambda c: null_outside(c, 0, 10), "double") == [
        0.0, 10.0, None, None, None]
    assert _one(spark, [0.0, -1.5, 3.0], non_negative, "double") == [0.0, None, 3.0]


def test_parse_date(spark):
    got = _one(spark, [" 05-03-2001 ", "31-02-2001", "1-2-2001", "", "2001-03-05", None, "29-02-2024"], parse_date)
    assert got == [dt.date(2001, 3, 5), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_parse_date_can_raise(spark):
    df = spark.createDataFrame([("31-02-2001",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_date("v", on_error="raise")).collect()


def test_null_sentinels(spark):
    got = _one(spark, [" unknown ", "UNKNOWN", "Unknown  Ltd", "\tunknown", None], null_sentinels)
    assert got == [None, None, "Unknown Ltd", " unknown", None]


def test_flags(spark):
    dates = [dt.date(2001, 1, 1), dt.date(2001, 12, 31), dt.date(2001, 1, 31), None]
    assert _one(spark, dates, approximate_date_flag, "date") == [True, True, False, False]
    assert _one(spark, ["Misc", "misc", None], generic_category_flag) == [True, False, None]
    assert _one(spark, ["/a/default.jpg", "/a/1.jpg", "/a/ DEFAULT.JPG", None], placeholder_flag) == [
        True, False, False, None]


def test_labels(spark):
    assert _one(spark, [5.9, 6.0, 8.99, 9.0, 10.0, None], value_band, "double") == [
        "0-5", "6-6,9", "8-8,9", "9-10", "9-10", None]
    assert _one(spark, [1979, 1980, 2024, 2025], decade_label, "int") == ["1970", "1980", "2020", "2020"]
    assert _one(spark, [1999, 2000, 2009, 2010, 2019, 2020], period_label, "int") == [
        None, "2000s", "2000s", "2010s", "2010s", None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("abc",), (None,), ("key-34406",), ("key-72182",)], "v string")
    compat = [r[0] for r in df.select(surrogate_key("v", method="murmur31")).collect()]
    assert compat == [1322437556, 142593372, 500441545, 500441545]
    keys = [r[0] for r in df.select(surrogate_key("v")).collect()]
    assert len(set(keys)) == 4
    pairs = spark.createDataFrame([("a", None), (None, "a"), ("a", "b"), ("a|1:b", None)], "x string, y string")
    assert len({r[0] for r in pairs.select(surrogate_key("x", "y")).collect()}) == 4
    again = [r[0] for r in df.select(surrogate_key("v")).collect()]
    assert again == keys


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(Decimal("30"), Decimal("80")), (Decimal("12.25"), Decimal("100")), (Decimal("-1"), Decimal("3")),
            (Decimal("1"), Decimal("0")), (None, Decimal("1")), (Decimal("0.1225"), Decimal("1")),
            (Decimal("-0.0125"), Decimal("1"))]
    df = spark.createDataFrame(rows, "n decimal(24,6), d decimal(24,6)")
    got = [r[0] for r in df.select(round_ratio("n", "d", 1)).collect()]
    assert got == [37.5, 12.3, -33.3, None, None, 12.3, -1.3]
