"""Column expressions on hand-made values, including malformed ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelkit.functions import (
    BUCKETS,
    cagr,
    county_part,
    growth_bucket,
    midpoint,
    normalize_key,
    period_label,
    round_half_even,
    state_part,
    to_number,
    to_whole,
)

NUMBERS = [
    ("42", 42.0),
    ("  42.10 ", 42.1),
    ("\t7 ", 7.0),
    ("4.2e1", 42.0),
    ("1E+05", 1e5),
    (".5", 0.5),
    ("5.", 5.0),
    ("-3.5", -3.5),
    ("+5", 5.0),
    ("inf", math.inf),
    ("-Infinity", -math.inf),
    ("NaN", None),
    ("NA", None),
    ("n/a", None),
    ("-", None),
    ("", None),
    ("1,234.50", None),
    ("1d", None),
    ("0x10", None),
    ("(X)", None),
    (None, None),
]


def evaluate(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_number(spark):
    got = evaluate(spark, to_number, [v for v, _ in NUMBERS])
    assert got == [want for _, want in NUMBERS]


def test_to_whole(spark):
    got = evaluate(spark, to_whole, ["2020", "2020.0", " 2020 ", "20l9", "FY", "", "Q3", "2020.5", None, "inf"])
    assert got == [2020, 2020, 2020, None, None, None, None, None, None, None]


def test_normalize_key(spark):
    values = ["420", "420.0", "00420", " 17460 ", "999999", "999999.0", "4.2e2", "n/a", "TBD", "", "420.5", None]
    got = evaluate(spark, normalize_key, values)
    assert got == ["00420", "00420", "00420", "17460", "999999", "999999", "00420", None, None, None, None, None]


def test_name_parts(spark):
    # Made-up place names with padding, tabs and a second comma.
    names = ["  Tamadville ,  BE\t", "Cedar, East, CC", "Dogwood", "Øster Haugen, JX", None, "Foo,"]
    counties = evaluate(spark, county_part, names)
    states = evaluate(spark, state_part, names)
    assert counties == ["Tamadville", "Cedar", "Dogwood", "Øster Haugen", None, "Foo"]
    assert states == ["BE", "East, CC", None, "JX", None, ""]


def test_midpoint_and_period(spark):
    df = spark.createDataFrame(
        [(1.0, 3.0, 2020, 1), (None, 9.0, 2021, None), (None, None, None, 4), (float("inf"), float("-inf"), 2020, 2)],
        "low double, high double, year bigint, qtr bigint",
    )
    rows = df.select(midpoint("low", "high").alias("m"), period_label("year", "qtr").alias("p")).collect()
    assert [r.m for r in rows] == [2.0, 9.0, None, None]
    assert [r.p for r in rows] == ["2020-Q1", None, None, "2020-Q2"]


@pytest.mark.parametrize(
    "start,end,years,expected",
    [
        (1.0, 4.0, 2.0, 1.0),
        (2.0, 2.0, 0.0, None),
        (0.0, 3.0, 1.0, None),
        (-1.0, 3.0, 1.0, None),
        (1.0, float("inf"), 1.0, None),
        (None, 3.0, 1.0, None),
        (4.0, 2.0, 0.5, -0.75),
    ],
)
def test_cagr(spark, start, end, years, expected):
    df = spark.createDataFrame([(start, end, years)], "s double, e double, t double")
    got = df.select(cagr("s", "e", "t")).collect()[0][0]
    assert (got is None and expected is None) or math.isclose(got, expected, rel_tol=1e-12)


def test_buckets_treat_missing_as_flat(spark):
    df = spark.createDataFrame(
        [(0.1, 0.1), (0.1, None), (None, 0.2), (0.0, -0.1), (None, None)], "d double, p double"
    )
    got = [r[0] for r in df.select(growth_bucket("d", "p")).collect()]
    assert got == [BUCKETS[0], BUCKETS[1], BUCKETS[2], BUCKETS[3], BUCKETS[3]]


def test_round_half_even_follows_binary_value(spark):
    got = evaluate(spark, round_half_even, [1.015, 2.675, 0.125, -0.125, 1.005, None], kind="double")
    # NumPy gives the same: 2.675 * 100 is exactly 267.5, which rounds to even.
    assert got == [1.01, 2.68, 0.12, -0.12, 1.0, None]
