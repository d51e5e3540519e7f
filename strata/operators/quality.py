"""Data-quality checks, their log rows and the gate that stops a bad load.

Each check is one distributed aggregation returning a one-row DataFrame in
the quality-log schema.  The threshold is logged as 0 and never compared:
a check passes only on an exact match.  Duplicate counts are *surplus*
rows (three copies count 2) and NULLs compare equal, which is what grouping
on the columns gives; ``countDistinct`` would skip rows holding a NULL.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.spans import repeats_by_day
from strata.sources import schemas
from strata.sources.tables import TableStore, align_by_name

ROW_COUNT_MATCH = "Row Count Match"
DUPLICATE_ROW_CHECK = "Duplicate Row Check"
DUPLICATE_KEY_CHECK = "Duplicate Key Check"
DATE_RANGE_COUNT = "Date Range Count"
NO_SOURCE = "N/A"
LOG_COLUMNS = schemas.QUALITY_LOG_COLUMNS


class QualityCheckFailed(ValueError):
    """Raised by a gate after every check row has been logged; ``logged`` holds those rows."""

    def __init__(self, message: str, logged: DataFrame):
        super().__init__(message)
        self.logged = logged


def _log_row(figures: DataFrame, job_name: str | Column, check_name: str, stage: str, target_table: str,
             source_table: str, passed: Column, message: Column) -> DataFrame:
    return figures.select(
        F.current_timestamp().alias("run_time"),
        F.lit(job_name).alias("job_name"),
        F.lit(check_name).alias("check_name"),
        F.lit(stage).alias("stage"),
        F.lit(target_table).alias("target_table_name"),
        F.lit(source_table or NO_SOURCE).alias("source_table_name"),
        F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("check_status"),
        F.col("a1").cast("long").alias("actual_1"),
        F.col("a2").cast("long").alias("actual_2"),
        F.lit(0).cast("long").alias("threshold"),
        message.alias("log_message"),
    )


def duplicate_surplus(df: DataFrame, cols: Sequence[str] | None = None, per: str | None = None) -> DataFrame:
    """One row, ``surplus``: rows minus distinct values of ``cols`` (all columns by default); with ``per``, one row for each of its values."""
    cols, per = list(cols) if cols else df.columns, [per] if per else []
    return (df.groupBy(*per, *cols).agg(F.count(F.lit(1)).alias("_n")).groupBy(*per)
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus")))


def row_count_match(source: DataFrame, target: DataFrame, job_name: str, stage: str,
                    target_table: str, source_table: str = "SourceData") -> DataFrame:
    """``Row Count Match``: passes when both sides have the same number of rows.

    Both counts come from one aggregation over a tagged union, not a join.
    """
    tagged = (source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
              .unionByName(target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))))
    figures = tagged.agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("a1"),
                         F.coalesce(F.sum("_t"), F.lit(0)).alias("a2"))
    passed = F.col("a1") == F.col("a2")
    message = F.when(passed, F.format_string("Counts match (%d)", F.col("a2"))).otherwise(
        F.format_string("Mismatch: Source has %d, Target has %d", F.col("a1"), F.col("a2")))
    return _log_row(figures, job_name, ROW_COUNT_MATCH, stage, target_table, source_table,
                    passed, message)


def _duplicate_row(figures: DataFrame, keys: Sequence[str] | None, job_name: str | Column, stage: str, target_table: str) -> DataFrame:
    """The log row of a duplicate check, over whole rows or ``keys``, from its ``surplus``."""
    figures = figures.withColumns({"a1": F.col("surplus"), "a2": F.lit(None).cast("long")})
    good, bad = "No duplicate rows found", "Found %d duplicate rows"
    if keys:
        shown = "[" + ", ".join(f"'{k}'" for k in keys) + "]"
        good, bad = f"Unique keys confirmed on {shown}", f"Found %d duplicate keys on {shown}"
    passed = F.col("a1") == 0
    message = F.when(passed, F.lit(good)).otherwise(F.format_string(bad, F.col("a1")))
    return _log_row(figures, job_name, DUPLICATE_KEY_CHECK if keys else DUPLICATE_ROW_CHECK, stage, target_table, NO_SOURCE, passed, message)


def duplicate_rows(df: DataFrame, job_name: str, stage: str, target_table: str) -> DataFrame:
    """``Duplicate Row Check`` over all columns."""
    return _duplicate_row(duplicate_surplus(df), None, job_name, stage, target_table)


def duplicate_keys(df: DataFrame, keys: Sequence[str], job_name: str, stage: str,
                   target_table: str, per: str | None = None, days: Sequence[_dt.date] | None = None) -> DataFrame:
    """``Duplicate Key Check`` over ``keys``; the message names them as a list.

    With ``per`` each of its values is checked by itself and has its own row, with the value after the job's name.
    With ``days`` as well, rows hold for spans of days (:mod:`strata.operators.spans`) and each of these days is checked, under the name ``per``.
    """
    job = F.concat_ws(" ", F.lit(job_name), F.col(per).cast("string")) if per else job_name
    surplus = repeats_by_day(df, keys, days, per).withColumnRenamed("repeats", "surplus") if days else duplicate_surplus(df, keys, per)
    return _duplicate_row(surplus, list(keys), job, stage, target_table)


def duplicate_audit(df: DataFrame, key_lists: Sequence[Sequence[str]], job_name: str, stage: str, target_table: str) -> list[DataFrame]:
    """The duplicate row check of a table and one duplicate key check for each of ``key_lists``, from a single scan.

    The table is grouped by all of these column lists at once (grouping sets), and each one's surplus is read from the few sums.
    Rows are dealt out in even portions first: a task that groups a whole file block would need memory for all different rows in it.
    """
    columns = df.columns
    lists = [columns, *(list(keys) for keys in key_lists)]
    # A column that is left out of a list sets its bit in the grouping id, the last column the lowest.
    ids = [sum(1 << i for i, c in enumerate(reversed(columns)) if c not in keys) for keys in lists]
    sets = [[F.col(c) for c in keys] for i, keys in enumerate(lists) if ids.index(ids[i]) == i]
    portions = df.hint("rebalance", *lists[-1])
    sums = (portions.groupingSets(sets, *columns).agg(F.grouping_id().alias("_list"), F.count(F.lit(1)).alias("_n"))
            .groupBy("_list").agg(F.sum(F.col("_n") - 1).alias("_surplus")).checkpoint(eager=True))

    def figures(i: int) -> DataFrame:
        return sums.agg(F.coalesce(F.sum(F.when(F.col("_list") == ids[i], F.col("_surplus"))), F.lit(0)).alias("surplus"))

    return [_duplicate_row(figures(i), keys if i else None, job_name, stage, target_table) for i, keys in enumerate(lists)]


def date_range_count(calendar: DataFrame, start: _dt.date, end: _dt.date, job_name: str,
                     stage: str, target_table: str) -> DataFrame:
    """``Date Range Count``: the calendar has ``end - start + 1`` rows."""
    expected = (end - start).days + 1
    figures = calendar.agg(F.count(F.lit(1)).alias("a1")).select(
        "a1", F.lit(expected).cast("long").alias("a2"))
    passed = F.col("a1") == F.col("a2")
    message = F.when(passed, F.lit("Row count matches calculation")).otherwise(
        F.format_string("Mismatch: Generated %d days, expected %d", F.col("a1"), F.col("a2")))
    return _log_row(figures, job_name, DATE_RANGE_COUNT, stage, target_table, NO_SOURCE,
                    passed, message)


def log_rows(checks: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), checks)


def append_to_log(store: TableStore, rows: DataFrame, layer: str = "main",
                  name: str = "quality_log") -> None:
    """Append check rows by column name; a missing source table becomes ``N/A``.

    Write errors surface to the caller; nothing is swallowed.
    """
    types = {f.name: f.dataType for f in schemas.QUALITY_LOG.fields}
    aligned = align_by_name(LOG_COLUMNS, types, rows, defaults={"source_table_name": NO_SOURCE})
    store.append(aligned, layer, name)


def run_gate(store: TableStore, checks: Sequence[DataFrame], log_layer: str = "main",
             log_name: str = "quality_log", raise_on_failure: bool = True) -> DataFrame:
    """Evaluate every check once, log all of them, then raise on any failure,
    or go on when ``raise_on_failure`` is off.

    Returns the logged rows (one per check, so collecting them is bounded by
    the number of checks, not the data).
    """
    rows = log_rows(checks)
    evaluated = rows.collect()
    spark = rows.sparkSession
    frozen = spark.createDataFrame(evaluated, schema=rows.schema)
    append_to_log(store, frozen, log_layer, log_name)
    failed = [r for r in evaluated if r["check_status"] != "PASS"]
    if failed and raise_on_failure:
        raise QualityCheckFailed(failed[0]["log_message"], frozen)
    return frozen
