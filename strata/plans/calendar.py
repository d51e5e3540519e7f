"""Calendar jobs: the date spine, the calendar dimension and date encodings.

The calendar runs from a fixed start (2025-01-01) to two years (730 days)
past the run day, and carries offsets relative to the run day, so it is
rebuilt on every run.  It is small by construction (one row per day), which
is why joins against it may broadcast it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import (CALENDAR_START, HORIZON_DAYS, calendar_end, calendar_parts,
                                    date_key, date_spine as spine, relative_offsets)
from strata.operators import quality
from strata.operators.star import date_dimension
from strata.plans.inputs import Inputs, work_store

CALENDAR_LAYER, CALENDAR_TABLE = "silver", "date_dim"

# Reference SQL (DuckDB) over the stored tables, used by the tests.
DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS date_actual
FROM generate_series(TIMESTAMP '2025-01-01',
                     CAST((SELECT max(snapshot_date) FROM release_snapshots) + 730 AS TIMESTAMP),
                     INTERVAL 1 DAY) AS t(d)
"""

RELEASE_DATE_KEYS_SQL = """
SELECT DISTINCT release_date,
       CAST(year(release_date) * 10000 + month(release_date) * 100 + day(release_date) AS INTEGER)
         AS sk_date
FROM release_snapshots
"""

RELEASE_CALENDAR_PARTS_SQL = """
SELECT release_date,
       CAST(year(release_date) AS INTEGER) AS year_actual,
       CAST(month(release_date) AS INTEGER) AS month_actual,
       CAST(day(release_date) AS INTEGER) AS day_actual,
       CAST(quarter(release_date) AS INTEGER) AS quarter_actual,
       CAST(isodow(release_date) AS INTEGER) AS day_of_week,
       dayname(release_date) AS day_name,
       monthname(release_date) AS month_name,
       strftime(release_date, '%b') AS month_name_short,
       CAST(week(release_date) AS INTEGER) AS week_of_year,
       isodow(release_date) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT release_date FROM release_snapshots)
"""

RELEASE_RELATIVE_OFFSETS_SQL = """
WITH run AS (SELECT max(snapshot_date) AS as_of FROM release_snapshots),
     d AS (SELECT DISTINCT release_date FROM release_snapshots),
     o AS (
       SELECT release_date,
              CAST(release_date - as_of AS INTEGER) AS day_offset,
              CAST((year(release_date) * 12 + month(release_date))
                   - (year(as_of) * 12 + month(as_of)) AS INTEGER) AS month_offset,
              CAST(year(release_date) - year(as_of) AS INTEGER) AS year_offset
       FROM d, run)
SELECT release_date, day_offset, month_offset, year_offset,
       day_offset = 0 AS is_current_day, month_offset = 0 AS is_current_month,
       year_offset = 0 AS is_current_year
FROM o
"""

def date_dimension_sql(as_of_sql: str = "(SELECT max(snapshot_date) FROM release_snapshots)") -> str:
    """Reference SQL of the calendar for the run day given by ``as_of_sql``."""
    return f"""
WITH run AS (SELECT {as_of_sql} AS as_of),
     spine AS (
       SELECT CAST(d AS DATE) AS date_actual
       FROM generate_series(TIMESTAMP '2025-01-01',
                            CAST((SELECT as_of FROM run) + 730 AS TIMESTAMP), INTERVAL 1 DAY) t(d))
SELECT date_actual,
       CAST(year(date_actual) * 10000 + month(date_actual) * 100 + day(date_actual) AS INTEGER)
         AS sk_date,
       CAST(year(date_actual) AS INTEGER) AS year_actual,
       CAST(month(date_actual) AS INTEGER) AS month_actual,
       CAST(day(date_actual) AS INTEGER) AS day_actual,
       CAST(quarter(date_actual) AS INTEGER) AS quarter_actual,
       CAST(isodow(date_actual) AS INTEGER) AS day_of_week,
       dayname(date_actual) AS day_name,
       monthname(date_actual) AS month_name,
       strftime(date_actual, '%b') AS month_name_short,
       CAST(week(date_actual) AS INTEGER) AS week_of_year,
       isodow(date_actual) IN (6, 7) AS is_weekend,
       CAST(date_actual - as_of AS INTEGER) AS day_offset,
       CAST(year(date_actual) - year(as_of) AS INTEGER) AS year_offset,
       CAST((year(date_actual) * 12 + month(date_actual)) - (year(as_of) * 12 + month(as_of))
            AS INTEGER) AS month_offset,
       date_actual = as_of AS is_current_day,
       (year(date_actual) * 12 + month(date_actual)) = (year(as_of) * 12 + month(as_of))
         AS is_current_month,
       year(date_actual) = year(as_of) AS is_current_year
FROM spine, run
"""


DATE_DIMENSION_BUILD_SQL = date_dimension_sql()


def date_spine(spark: SparkSession, data_dir: str, start: _dt.date | None = None,
               end: _dt.date | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Defaults are the calendar's: 2025-01-01 to the run day + 730 days, the run
    day being the latest snapshot day.
    """
    start = start or CALENDAR_START
    if end is None:
        end = calendar_end(Inputs(spark, data_dir).snapshot_run_day())
    return spine(spark, start, end)


def _distinct_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).snapshots.select("release_date").distinct()


def release_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct announced release date with its ``yyyymmdd`` date key."""
    return _distinct_release_dates(spark, data_dir).select(
        "release_date", date_key("release_date").alias("sk_date"))


def release_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct announced release date with calendar parts, names and ISO week fields."""
    parts = calendar_parts("release_date")
    return _distinct_release_dates(spark, data_dir).select(
        "release_date", *[v.alias(k) for k, v in parts.items()])


def release_relative_offsets(spark: SparkSession, data_dir: str,
                             as_of: _dt.date | None = None) -> DataFrame:
    """Each distinct announced release date against the run day: day, month and
    year offsets and the matching "current" flags."""
    as_of = as_of or Inputs(spark, data_dir).snapshot_run_day()
    offs = relative_offsets("release_date", as_of)
    order = ["day_offset", "month_offset", "year_offset", "is_current_day", "is_current_month",
             "is_current_year"]
    return _distinct_release_dates(spark, data_dir).select(
        "release_date", *[offs[k].alias(k) for k in order])


def build_calendar(spark: SparkSession, as_of: _dt.date, start: _dt.date = CALENDAR_START,
                   horizon_days: int = HORIZON_DAYS) -> DataFrame:
    return date_dimension(spark, start, calendar_end(as_of, horizon_days), as_of)


def publish_calendar(store, spark: SparkSession, as_of: _dt.date, job_name: str = "build_calendar",
                     start: _dt.date = CALENDAR_START, horizon_days: int = HORIZON_DAYS):
    """Check, log and write the calendar; returns (calendar, log rows).

    Both checks are logged; a failure raises before the calendar is written.
    """
    end = calendar_end(as_of, horizon_days)
    calendar = build_calendar(spark, as_of, start, horizon_days).checkpoint(eager=True)
    rows = quality.run_gate(store, [
        quality.duplicate_keys(calendar, ["sk_date"], job_name, "Silver", CALENDAR_TABLE),
        quality.date_range_count(calendar, start, end, job_name, "Silver", CALENDAR_TABLE),
    ])
    store.replace(calendar, CALENDAR_LAYER, CALENDAR_TABLE)
    return store.read(CALENDAR_LAYER, CALENDAR_TABLE), rows


def date_dimension_build(spark: SparkSession, data_dir: str,
                         as_of: _dt.date | None = None) -> DataFrame:
    """Build, check and publish the 18-column calendar; returns the published table."""
    as_of = as_of or Inputs(spark, data_dir).snapshot_run_day()
    calendar, _ = publish_calendar(work_store(spark, "calendar"), spark, as_of)
    return calendar


def calendar_day_count_check(spark: SparkSession, data_dir: str,
                             as_of: _dt.date | None = None) -> DataFrame:
    """The day-count quality-log row of the calendar built for the run day."""
    as_of = as_of or Inputs(spark, data_dir).snapshot_run_day()
    _, rows = publish_calendar(work_store(spark, "calendar"), spark, as_of)
    return (rows.where(F.col("check_name") == quality.DATE_RANGE_COUNT)
            .drop("job_name"))
