"""Boundary values of the column functions."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions.ages import completed_years, year_difference
from starforge.functions.buckets import age_group, runtime_category, women_led
from starforge.functions.calendar import calendar_columns
from starforge.functions.text import fold_series, trim_char

import pandas as pd


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_runtime_category_boundaries(spark):
    rows = [(None,), (0,), (59,), (60,), (119,), (120,), (-5,), (1000,)]
    got = _one(spark, "r int", rows, runtime_category(F.col("r")))
    assert got == ["Unknown", "Short", "Short", "Feature", "Feature", "Long", "Short", "Long"]


def test_age_group_by_birth_year(spark):
    as_of = F.lit(dt.date(2024, 6, 15))
    years = [2025, 2007, 2006, 2000, 1999, 1990, 1989, 1975, 1974]
    rows = [(dt.date(y, 12, 31),) for y in years] + [(None,)]
    got = _one(spark, "d date", rows, age_group(F.col("d"), as_of))
    assert got == [
        "Under 18", "Under 18", "18-24", "18-24", "25-34", "25-34", "35-49", "35-49", "50+",
        "50+",
    ]


def test_women_led_needs_two_exact_female(spark):
    rows = [("Female", "Female"), ("Female", "Male"), ("Female", None), ("female", "Female")]
    got = _one(spark, "a string, b string", rows, women_led(F.col("a"), F.col("b")))
    assert got == [True, False, False, False]


def test_completed_years_leap_day_and_future(spark):
    rows = [
        (dt.date(2000, 2, 29), dt.date(2023, 2, 28)),
        (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
        (dt.date(2025, 1, 1), dt.date(2024, 6, 15)),
        (dt.date(2030, 6, 16), dt.date(2024, 6, 15)),
        (None, dt.date(2024, 6, 15)),
    ]
    got = _one(spark, "b date, a date", rows, completed_years(F.col("b"), F.col("a")))
    assert got == [22, 23, 0, -6, None]
    diff = _one(spark, "b date, a date", rows[:1], year_difference(F.col("b"), F.col("a")))
    assert diff == [23]


def test_calendar_iso_week_keeps_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    cal = calendar_columns(F.col("d"))
    rows = df.select(*[v.alias(k) for k, v in cal.items()]).collect()
    assert [(r.year, r.week, r.month) for r in rows] == [
        (2021, 53, "January  "), (2024, 1, "December "),
    ]


def test_trim_quotes(spark):
    rows = [('"Drama"',), ('""Sci"Fi"',), ('""',), (None,)]
    assert _one(spark, "g string", rows, trim_char(F.col("g"))) == ["Drama", 'Sci"Fi', "", None]


def test_simple_case_folding():
    s = pd.Series(["ANN", "Straße", "STRAẞE", "ΟΔΟΣ", "İstanbul", None, "ǅ"])
    assert list(fold_series(s)) == ["ann", "straße", "straße", "οδοσ", "İstanbul", None, "ǆ"]
