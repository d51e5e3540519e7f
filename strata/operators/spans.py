"""Rows that hold for a span of days: from ``held_from`` up to, but not including, ``held_until``.

A table that is kept for every day mostly repeats the day before.  As spans, a row is stored and shuffled once for all the days on which it
stays the same, and the table of any day is a filter (:func:`on_day`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.latest import first_per_key

HELD_FROM, HELD_UNTIL = "held_from", "held_until"
SPAN = [HELD_FROM, HELD_UNTIL]


def on_day(rows: DataFrame, day: _dt.date) -> DataFrame:
    """The rows that hold on ``day``."""
    return rows.where((F.col(HELD_FROM) <= F.lit(day)) & (F.col(HELD_UNTIL) > F.lit(day))).drop(*SPAN)


def first_on_each_day(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """What :func:`strata.operators.latest.first_per_key` gives on every day, as spans.

    Within a key the answer can change only where a row begins or ends, so rows are compared on those days alone.
    """
    of_key = Window.partitionBy(*keys)
    turns = F.array_union(F.collect_set(HELD_FROM).over(of_key), F.collect_set(HELD_UNTIL).over(of_key))
    own = F.filter("_turns", lambda day: (day >= F.col(HELD_FROM)) & (day < F.col(HELD_UNTIL)))
    compared = rows.withColumn("_turns", turns).withColumn("_day", F.explode(own))
    following = F.array_min(F.filter("_turns", lambda day: day > F.col("_day")))
    compared = compared.withColumns({HELD_FROM: F.col("_day"), HELD_UNTIL: following}).drop("_turns", "_day")
    return first_per_key(compared, [*keys, HELD_FROM], order)


def joined_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The days on which each of ``keys`` has any row, as few spans as possible."""
    by_start = Window.partitionBy(*keys).orderBy(HELD_FROM)
    gap = F.coalesce(F.col(HELD_FROM) > _reached(keys), F.lit(True)).cast("int")
    return (rows.select(*keys, *SPAN).distinct().withColumn("_gap", gap).withColumn("_run", F.sum("_gap").over(by_start))
            .groupBy(*keys, "_run").agg(F.min(HELD_FROM).alias(HELD_FROM), F.max(HELD_UNTIL).alias(HELD_UNTIL)).drop("_run"))


def repeats_by_day(rows: DataFrame, keys: Sequence[str], days: Sequence[_dt.date], day_col: str) -> DataFrame:
    """For each of ``days``, ``repeats``: the rows that hold on it minus their distinct ``keys``.

    A row repeats its key from its start until the last end among the rows that began before it.
    """
    every = F.array(*(F.lit(day) for day in days))
    repeated = F.filter(every, lambda day: (day >= F.col(HELD_FROM)) & (day < F.least(HELD_UNTIL, "_reached")))
    found = (rows.select(*keys, *SPAN).withColumn("_reached", _reached(keys)).where(F.col("_reached") > F.col(HELD_FROM))
             .select(F.explode(repeated).alias(day_col), F.lit(1).alias("_n")))
    none = rows.sparkSession.range(1).select(F.explode(every).alias(day_col), F.lit(0).alias("_n"))
    return found.unionByName(none).groupBy(day_col).agg(F.sum("_n").alias("repeats"))


def _reached(keys: Sequence[str]) -> Column:
    """The last end among the key's rows that come before this one by their start."""
    return F.max(HELD_UNTIL).over(Window.partitionBy(*keys).orderBy(HELD_FROM).rowsBetween(Window.unboundedPreceding, -1))
