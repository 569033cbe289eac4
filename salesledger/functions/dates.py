"""Calendar helpers: month starts, calendar days and month ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Default span of the calendar table (both ends included).
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date, typed DATE."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def calendar_fields(c: Column | str, prefix: str = "") -> list[Column]:
    """The seven calendar columns for a date: ISO week, month, quarter,
    calendar year, full English day name and a weekend flag."""
    d = F.col(c) if isinstance(c, str) else c
    return [
        d.alias(f"{prefix}calendar_date"),
        F.weekofyear(d).alias(f"{prefix}calendar_week"),
        F.month(d).alias(f"{prefix}calendar_month"),
        F.quarter(d).alias(f"{prefix}calendar_quarter"),
        F.year(d).alias(f"{prefix}calendar_year"),
        F.date_format(d, "EEEE").alias(f"{prefix}calendar_day_name"),
        F.dayofweek(d).isin(1, 7).alias(f"{prefix}is_weekend"),
    ]


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with calendar fields."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d")
    )
    return days.select(*calendar_fields("d"))


def month_ends(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Last day of every month the range touches, even one after ``end``."""
    months = spark.range(1).select(
        F.explode(
            F.sequence(F.trunc(F.lit(start), "month"), F.lit(end), F.expr("interval 1 month"))
        ).alias("m")
    )
    return months.select(F.last_day("m").alias("month_end"))


def month_ends_between(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    """Month ends touched by the range [lo, hi] held in a one-row DataFrame."""
    return bounds.select(
        F.explode(F.sequence(F.trunc(F.col(lo), "month"), F.col(hi), F.expr("interval 1 month"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))


def wall_time(t) -> Column:
    """A TIMESTAMP_NTZ literal with exactly the wall-clock time of a naive
    ``datetime`` (as collected from a TIMESTAMP_NTZ column), independent of
    the session's and the Python process's time zones."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
