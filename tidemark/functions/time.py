"""Time parsing and calendar arithmetic (session time zone is UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


ISO_TIMESTAMP = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?$"


def parse_iso_timestamp(c: Column) -> Column:
    """ISO-8601 text without zone (``T`` or space, up to six fraction digits) as UTC.

    Any other text becomes NULL, also what a cast would accept: a lone year or
    time, a zone, or more fraction digits than a timestamp holds.
    """
    return F.when(c.rlike(ISO_TIMESTAMP), c.try_cast("timestamp"))


def utc_date(c: Column) -> Column:
    """Calendar date of a timestamp in the session (UTC) zone."""
    return F.to_date(c)


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def month_diff(start: Column, end: Column) -> Column:
    """Number of month boundaries from ``start`` to ``end``: 12 * years + months.

    Unlike ``months_between`` it ignores the day of month, so 31 January to
    1 February is one month and 1 February back to 20 January is minus one.
    """
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("long")


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` included to ``end`` excluded; empty when start >= end.

    The days are generated by ``sequence`` on an executor, so the spine costs
    one row of driver input whatever its length.
    """
    s, e = _as_date(start), _as_date(end)
    if s >= e:
        return spark.range(0).select(F.lit(s).alias(name)).limit(0)
    last = e - dt.timedelta(days=1)
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(last))).alias(name))


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A UTC instant as a timestamp literal, independent of the Python process's zone.

    Naive datetimes and zone-less text are taken as UTC.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")
