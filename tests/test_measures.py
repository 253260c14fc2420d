"""Column builders on small hand-made rows, checked against brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from lakemarts.functions import (
    category_count,
    day_diff,
    equals,
    indicator,
    mean_day_diff,
    month_key,
)


def test_category_counts_match_exactly_and_never_null(spark):
    rows = [("F",), ("f",), (" O",), ("O",), (None,), ("X",), ("F",)]
    df = spark.createDataFrame(rows, "s string")
    row = df.agg(
        category_count("s", "F").alias("f"),
        category_count("s", "O").alias("o"),
        category_count("s", "P").alias("p"),
    ).first()
    assert (row.f, row.o, row.p) == (2, 1, 0)


def test_indicator_and_equals_are_three_valued(spark):
    rows = [("R",), ("r",), ("R ",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(indicator("s", "R").alias("i"), equals("s", "R").alias("e")).collect()
    assert [(r.i, r.e) for r in got] == [(1, True), (0, False), (0, False), (0, None)]


def test_month_key_for_dates_timestamps_and_text(spark):
    df = spark.createDataFrame(
        [
            (dt.date(1995, 1, 31), dt.datetime(1995, 1, 31, 23, 59, 59), "1995-01-31"),
            (dt.date(1995, 2, 1), dt.datetime(1995, 2, 1, 0, 0, 0), "1995-02-01"),
            (None, None, None),
        ],
        "d date, t timestamp_ntz, s string",
    )
    got = df.select(month_key("d"), month_key("t"), month_key("s")).collect()
    assert [tuple(r) for r in got] == [("1995-01",) * 3, ("1995-02",) * 3, (None,) * 3]


def test_day_diff_counts_calendar_days_signed(spark):
    df = spark.createDataFrame(
        [
            (dt.date(1996, 2, 28), dt.date(1996, 3, 1)),
            (dt.date(1995, 1, 5), dt.date(1995, 1, 1)),
            (dt.date(1995, 1, 5), dt.date(1995, 1, 5)),
            (dt.date(1995, 1, 5), None),
        ],
        "ship date, receipt date",
    )
    got = [r.d for r in df.select(day_diff("receipt", "ship").alias("d")).collect()]
    assert got == [2, -4, 0, None]
    mean = df.agg(mean_day_diff("receipt", "ship").alias("m")).first().m
    assert mean == (2 - 4 + 0) / 3


def test_day_diff_ignores_time_of_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(1995, 1, 1, 23, 0), dt.date(1995, 1, 2))], "ship timestamp_ntz, receipt date"
    )
    assert df.select(day_diff("receipt", "ship").alias("d")).first().d == 1


def test_malformed_date_text_raises(spark):
    # Made up for the test: text that is not a date.
    df = spark.createDataFrame([("not a date",)], "s string")
    with pytest.raises(Exception):
        df.select(month_key("s")).collect()

