"""Timestamp parsing, elapsed time and calendar attributes as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILESTONE_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, pattern: str = MILESTONE_PATTERN) -> Column:
    """Strict parse of a text timestamp (session zone UTC); any other text gives NULL.

    The whole text must match: a 'T', a zone suffix, fractions, impossible
    calendar dates, 'n/a' and empty text all give NULL.
    """
    return F.try_to_timestamp(_col(c).cast("string"), F.lit(pattern))


def elapsed(start, end, unit: str) -> Column:
    """Whole ``unit``s (HOUR or DAY) from ``start`` to ``end``, truncated toward zero.

    Signed; NULL when either side is NULL.
    """
    return F.timestamp_diff(unit.upper(), _col(start), _col(end)).cast("long")


def date_key(c) -> Column:
    """yyyymmdd integer of the calendar date of a timestamp or date."""
    return F.date_format(F.to_date(_col(c)), "yyyyMMdd").cast("long")


def month_start(c) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_of_year_sunday(c) -> Column:
    """Week number with weeks starting on Sunday, 0 before the year's first Sunday."""
    d = _col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def date_spine(spark, start: str, end: str, name: str = "full_date"):
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name))


def date_parts(c) -> dict[str, Column]:
    """Year, quarter, month, day, weekday (Sunday 1), day of year and Sunday-based week."""
    d = _col(c)
    return {"year": F.year(d).cast("long"), "quarter": F.quarter(d).cast("long"), "month": F.month(d).cast("long"),
            "day": F.dayofmonth(d).cast("long"), "day_of_week": F.dayofweek(d).cast("long"),
            "day_of_year": F.dayofyear(d).cast("long"), "week_of_year": week_of_year_sunday(d)}


def date_names(c) -> dict[str, Column]:
    """Long and short English month and day names."""
    d = _col(c)
    return {"month_name": F.date_format(d, "MMMM"), "month_name_short": F.date_format(d, "MMM"),
            "day_name": F.date_format(d, "EEEE"), "day_name_short": F.date_format(d, "EEE")}
