"""Recurring items: which rows of a schedule fall due on a date.

Rules: only active rows (a NULL flag is inactive); a NULL frequency reads as
``DAILY`` and a NULL number as 0; the frequency is upper-cased but not
trimmed.  ``DAILY`` is always due, ``WEEKLY`` when the number is the ISO
weekday (Monday 1), ``MONTHLY`` when it is the day of the month (so 31 never
fires in a shorter month), anything else never.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import date_spine, iso_weekday

DAILY, WEEKLY, MONTHLY = "DAILY", "WEEKLY", "MONTHLY"


def frequency(col: str = "job_frequency") -> Column:
    return F.coalesce(F.col(col), F.lit(DAILY))


def schedule_number(col: str = "schedule_number") -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def active(col: str = "is_active") -> Column:
    return F.coalesce(F.col(col), F.lit(False))


def due_on(run_date: _dt.date, freq_col: str = "job_frequency",
           number_col: str = "schedule_number", active_col: str = "is_active") -> Column:
    """Predicate: the row is due on ``run_date``."""
    freq = F.upper(frequency(freq_col))
    num = schedule_number(number_col)
    return active(active_col) & (
        (freq == DAILY)
        | ((freq == WEEKLY) & (num == F.lit(run_date.isoweekday())))
        | ((freq == MONTHLY) & (num == F.lit(run_date.day))))


def due_counts_by_day(items: DataFrame, start: _dt.date, end: _dt.date,
                      freq_col: str = "job_frequency", number_col: str = "schedule_number",
                      active_col: str = "is_active") -> DataFrame:
    """(run_date, due_count) for every day from ``start`` to ``end``.

    No day is paired with every item.  Items are first counted per
    (kind, number): one bucket for daily items, one per weekday, one per day
    of month, at most 39 rows whatever the schedule's size, which is the
    proven bound that lets the bucket table be broadcast.  Each day then
    looks up its three buckets.
    """
    freq = F.upper(frequency(freq_col))
    num = schedule_number(number_col)
    kind = (F.when(freq == DAILY, F.lit(DAILY))
            .when((freq == WEEKLY) & num.between(1, 7), F.lit(WEEKLY))
            .when((freq == MONTHLY) & num.between(1, 31), F.lit(MONTHLY)))
    buckets = (items.where(active(active_col))
               .select(kind.alias("kind"),
                       F.when(freq == DAILY, F.lit(0)).otherwise(num).cast("int").alias("number"))
               .where(F.col("kind").isNotNull())
               .groupBy("kind", "number").agg(F.count(F.lit(1)).alias("n")))
    days = date_spine(items.sparkSession, start, end, "run_date")
    wanted = days.select("run_date", F.inline(F.array(
        F.struct(F.lit(DAILY).alias("kind"), F.lit(0).alias("number")),
        F.struct(F.lit(WEEKLY).alias("kind"), iso_weekday("run_date").alias("number")),
        F.struct(F.lit(MONTHLY).alias("kind"), F.dayofmonth("run_date").cast("int").alias("number")),
    )))
    return (wanted.join(F.broadcast(buckets), ["kind", "number"], "left")
            .groupBy("run_date")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("due_count")))
