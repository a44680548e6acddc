"""Column expressions: rounding, keys, calendar arithmetic, text cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import (
    cents_to_dollars,
    clean_text,
    day_spine,
    money_sum,
    month_diff,
    monthly_amount,
    round_half_away,
    surrogate_key,
)
from tidemark.functions.time import parse_iso_timestamp


def test_annual_amounts_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(999, "monthly"), (9990, "annual"), (39990, "annual"), (54990, "annual")], "c long, p string")
    out = df.select(cents_to_dollars(F.col("c")).alias("a"), F.col("p")).select(
        "a", monthly_amount(F.col("a"), F.col("p")).alias("m")
    )
    assert [tuple(r) for r in out.collect()] == [(9.99, 9.99), (99.9, 8.33), (399.9, 33.32), (549.9, 45.83)]


def test_round_half_away_handles_negative_halves(spark):
    df = spark.createDataFrame([(-0.125,), (0.125,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [-0.13, 0.13, 2.5]


def test_money_sum_is_exact_in_cents(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (-0.3,)], "x double").repartition(3)
    assert df.agg(money_sum("x")).first()[0] == 0.0


def test_surrogate_key_text_rules(spark):
    df = spark.createDataFrame(
        [(7, "new", dt.datetime(2024, 1, 4, 0, 44, 29), dt.date(2024, 1, 2)),
         (7, None, dt.datetime(2024, 1, 4, 0, 44, 29, 120000), dt.date(2024, 1, 2))],
        "i long, s string, t timestamp, d date",
    )
    got = [r[0] for r in df.select(surrogate_key(df, "i", "s", "t", "d")).collect()]
    import hashlib

    want = [
        hashlib.md5(b"7-new-2024-01-04T00:44:29-2024-01-02").hexdigest(),
        hashlib.md5(b"7-_dbt_utils_surrogate_key_null_-2024-01-04T00:44:29.120000-2024-01-02").hexdigest(),
    ]
    assert got == want


def test_month_diff_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 1), dt.date(2024, 1, 20)), (dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2023, 12, 1), dt.date(2025, 1, 1))],
        "a date, b date",
    )
    assert [r[0] for r in df.select(month_diff(F.col("a"), F.col("b"))).collect()] == [-1, 1, 13]


def test_day_spine_excludes_end_and_is_empty_when_reversed(spark):
    days = [r[0] for r in day_spine(spark, "2024-01-30", "2024-02-02").collect()]
    assert days == [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    assert day_spine(spark, "2024-02-02", "2024-02-02").count() == 0
    assert day_spine(spark, "2024-03-01", "2024-02-02").count() == 0


def test_clean_text_strips_spaces_and_no_break_spaces_not_tabs(spark):
    df = spark.createDataFrame([("\u00a0 Ada \u00a0",), ("\tBob ",), ("ÉLODIE",), (None,)], "s string")
    assert [r[0] for r in df.select(clean_text(F.col("s"))).collect()] == ["ada", "\tbob", "élodie", None]


def test_only_full_iso_times_are_read(spark):
    texts = ["2024-05-01T10:20:30", "2024-05-01 10:20:30.123456", "2024", "T12:30", "2024-05-01T10:20:30.1234567", "2024-13-01T00:00:00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_timestamp(F.col("t")).alias("p")).collect()
    assert [r.p is not None for r in rows] == [True, True, False, False, False, False, False]
