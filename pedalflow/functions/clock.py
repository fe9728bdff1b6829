"""Durations and calendar features of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``.

    Each side is truncated to the second before subtracting, so 00:00:00.9 to
    00:01:00.1 is 60 seconds.
    """
    return F.unix_seconds(end) - F.unix_seconds(start)


def int_div(a: Column, b) -> Column:
    """Floor division of integers (exact while values stay below 2**53)."""
    return F.floor(a / b)


def rounded_hundredths(seconds: Column) -> Column:
    """Minutes in integer hundredths, rounded half up: (10 * s + 3) div 6."""
    return int_div(seconds * 10 + 3, F.lit(6))


def duration_minutes(seconds: Column) -> Column:
    """Seconds as minutes rounded half up to two places, as a double.

    Integer arithmetic avoids floating-point ties: the result is exactly
    ``rounded_hundredths(seconds) / 100``.
    """
    return rounded_hundredths(seconds) / F.lit(100)


def mean_hundredths(sum_h: Column, n: Column) -> Column:
    """Mean of values given in hundredths, rounded half up, back in units.

    ``((2 * sum_h + n) div (2 * n)) / 100``; NULL when ``n`` is 0.
    """
    return F.when(n > 0, int_div(sum_h * 2 + n, n * 2) / F.lit(100))


def hour_bucket(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def day_of_week(ts: Column) -> Column:
    """1 is Sunday and 7 is Saturday."""
    return F.dayofweek(ts).cast("bigint")


def is_weekend(ts: Column) -> Column:
    return F.dayofweek(ts).isin(1, 7)


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("bigint")


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(d), "month")
