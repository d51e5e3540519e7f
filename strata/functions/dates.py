"""Calendar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Weeks follow ISO 8601 (Monday is day 1, week 1 holds the first Thursday) and
sit beside the plain calendar year, as a calendar dimension usually shows
them; names are English.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = _dt.date(2025, 1, 1)
HORIZON_DAYS = 730


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """Integer ``yyyymmdd`` key of a date; orders exactly as the dates do."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col_of(d)) + 1).cast("int")


def calendar_parts(d) -> dict[str, Column]:
    """Year, month, day, quarter, ISO weekday, English names, ISO week, weekend flag."""
    d = col_of(d)
    dow = iso_weekday(d)
    return {
        "year_actual": F.year(d).cast("int"),
        "month_actual": F.month(d).cast("int"),
        "day_actual": F.dayofmonth(d).cast("int"),
        "quarter_actual": F.quarter(d).cast("int"),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "month_name": F.date_format(d, "MMMM"),
        "month_name_short": F.date_format(d, "MMM"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "is_weekend": dow.isin(6, 7),
    }


def relative_offsets(d, as_of: _dt.date) -> dict[str, Column]:
    """Signed distance from ``as_of`` in days, whole calendar months and years, and
    the three "is current" flags."""
    d = col_of(d)
    ref = F.lit(as_of)
    day_offset = F.datediff(d, ref).cast("int")
    month_offset = ((F.year(d) * 12 + F.month(d)) - (as_of.year * 12 + as_of.month)).cast("int")
    year_offset = (F.year(d) - as_of.year).cast("int")
    return {
        "day_offset": day_offset,
        "month_offset": month_offset,
        "year_offset": year_offset,
        "is_current_day": day_offset == 0,
        "is_current_month": month_offset == 0,
        "is_current_year": year_offset == 0,
    }


def date_spine(spark: SparkSession, start: _dt.date, end: _dt.date,
               column: str = "date_actual") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; none when start > end.

    Generated with ``spark.range`` so the days are split across tasks like any
    other range, rather than built as one array in one row.
    """
    n = (end - start).days + 1
    if n <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias(column)).limit(0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(column))


def calendar_end(as_of: _dt.date, horizon_days: int = HORIZON_DAYS) -> _dt.date:
    return as_of + _dt.timedelta(days=horizon_days)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    ``to_utc_timestamp`` shifts the instant so that rendering it in the
    session zone shows its UTC wall-clock time; taking the date of that is
    the UTC date.
    """
    zone = F.current_timezone()
    return F.to_date(F.to_utc_timestamp(col_of(ts), zone))


def utc_midnight(day: _dt.date) -> Column:
    """The instant 00:00 UTC of ``day``, whatever the session time zone."""
    return F.lit(f"{day.isoformat()} 00:00:00+00:00").cast("timestamp")
