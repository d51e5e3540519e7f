"""Streaming jobs: pages to landing rows, snapshots to history, log counts.

Each job reads its stored table as a file stream, keeps its progress in a
checkpoint folder and writes through idempotent sinks, so a stop and restart
at any point gives the same final result.  ``availableNow`` triggers process
what has arrived and stop, which is how a scheduled run uses them; a
long-running deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.operators import scd2
from strata.plans.history import (MERGE_KEY, history_table, last_merged_day, latest_per_merge_key,
                                  publish_days, stored_history)
from strata.plans.ingest import (RELEASE_INGEST_SQL, entry_fields, entry_rows, landing_rows,
                                 page_payloads)
from strata.plans.inputs import Inputs
from strata.session import fresh_work_dir
from strata.sources import schemas
from strata.sources.tables import TableStore, is_directory
from strata.streaming.sinks import read_batches, write_batch_once

LATE_DAYS = 6
LATE_ROWS = "late_snapshots"
LANDING_SCHEMA = ("page_id bigint, group_index int, entry_index int, uk_release_id string, "
                  "movie_title string, release_date date, imdb_id_ref string, poster_url string, "
                  "genres string, cast_members string")
COUNT_SCHEMA = "run_date date, check_name string, check_status string, row_count bigint"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a file stream: new files are new rows.

    A table stored as one file is streamed from its folder with a name filter,
    since a file stream watches a folder.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- pages

def stream_page_ingest(spark: SparkSession, source: DataFrame, work_dir: str,
                       as_of: _dt.date) -> DataFrame:
    """Run the page ingest over a stream of page rows until it has caught up.

    An entry is recognised across batches by its page and place (streaming
    de-duplication keeps those seen in the state store), so only the entries' fields are
    shuffled, never a page.  Each batch's landing rows go to their own batch folder.
    """
    sink = f"{work_dir}/landing_rows"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, sink, batch_id)

    rows = landing_rows(entry_fields(entry_rows(page_payloads(source))), as_of)
    query = (rows.writeStream
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(each_batch).trigger(availableNow=True).start())
    _run(query)
    return read_batches(spark, sink, LANDING_SCHEMA)


def page_stream_ingest(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Stored pages ingested as a stream; the landing rows after it caught up."""
    as_of = as_of or Inputs(spark, data_dir).pages_run_day()
    work_dir = work_dir or fresh_work_dir(spark, "page-stream")
    return stream_page_ingest(spark, table_stream(spark, data_dir, "release_pages"), work_dir, as_of)


# ---------------------------------------------------------------- snapshots

def _after(day: _dt.date | None):
    """Whether a snapshot day is later than ``day``; any is when there is none."""
    return F.lit(True) if day is None else F.col("snapshot_date") > F.lit(day)


def _merge_completed_days(spark: SparkSession, store: TableStore, raw_folder: str,
                          seed_history: DataFrame, newest_load_day: _dt.date | None) -> None:
    """Merge, oldest first, every staged day that is complete and not yet merged.

    A day is complete once a row loaded more than ``LATE_DAYS`` days after it
    has arrived (``newest_load_day`` is the UTC date of the newest load of the batch at hand;
    what earlier batches completed is merged already), or when ``newest_load_day`` is None (the input has ended).  The days that
    complete together are reduced to one row per key in one pass and their
    histories published day by day (:func:`strata.plans.history.publish_days`).
    """
    rows = read_batches(spark, raw_folder, schemas.RELEASE_SNAPSHOTS).where(_after(last_merged_day(store)))
    if newest_load_day is not None:
        rows = rows.where(F.col("snapshot_date") < F.lit(newest_load_day - _dt.timedelta(days=LATE_DAYS)))
    ready = sorted(r[0] for r in rows.where("snapshot_date is not null").select("snapshot_date").distinct().collect())
    if not ready:
        return
    sources = latest_per_merge_key(rows, extra_keys=["snapshot_date"]) \
        .where(F.col(MERGE_KEY).isNotNull()).select("snapshot_date", *schemas.LANDING_COLUMNS)
    publish_days(history_table(store), seed_history, sources, ready)


def stream_snapshot_history(spark: SparkSession, source: DataFrame, seed_history: DataFrame,
                            work_dir: str, input_complete: bool = False) -> DataFrame:
    """Maintain the history from a stream of snapshot rows.

    Rows are staged per batch, sorted by day so that Parquet row-group
    statistics let a day's read skip the rest; a day is merged once, when it is
    complete, and what it changed is written under its name,
    so a restart skips every merged day.  Rows that arrive after their day was merged can't change
    it any more; they are kept in ``late_snapshots`` (see :func:`late_snapshot_rows`).  With ``input_complete`` (the whole
    table has arrived) the days still open are merged once the stream has
    caught up; otherwise they wait for later rows.
    """
    store = TableStore(spark, f"{work_dir}/warehouse")
    raw = f"{work_dir}/staged_snapshots"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.sortWithinPartitions("snapshot_date"), raw, batch_id)
        # Before this batch merges any day, so that a repeated batch finds the same late rows.
        write_batch_once(batch.where(~_after(last_merged_day(store))), f"{work_dir}/{LATE_ROWS}", batch_id)
        newest = batch.agg(utc_date(F.max("loaded_at"))).first()[0]
        if newest is not None:
            _merge_completed_days(spark, store, raw, seed_history, newest)

    query = (source.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(each_batch).trigger(availableNow=True).start())
    _run(query)
    if input_complete:
        _merge_completed_days(spark, store, raw, seed_history, None)
    return stored_history(store, seed_history)


def late_snapshot_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The snapshot rows that reached the stream of ``work_dir`` after their day was merged."""
    return read_batches(spark, f"{work_dir}/{LATE_ROWS}", schemas.RELEASE_SNAPSHOTS)


def snapshot_stream_history(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """The history maintained from the snapshot stream, once every day is complete.

    The stored table is read to its end, so the stream's input is complete
    when it has caught up.
    """
    inputs = Inputs(spark, data_dir)
    work_dir = work_dir or fresh_work_dir(spark, "snapshot-stream")
    return stream_snapshot_history(spark, table_stream(spark, data_dir, "release_snapshots"),
                                   inputs.history, work_dir, input_complete=True)


# ---------------------------------------------------------------- quality log

def stream_log_counts(spark: SparkSession, source: DataFrame, work_dir: str) -> DataFrame:
    """Running counts per (UTC run date, check, status) of a stream of log rows.

    No watermark: a row counts in its own day however late it arrives.  The
    state holds one count per group (days x checks x statuses), and each
    batch publishes the complete, updated count table as a new version of the
    sink table, so a replayed batch only republishes the same counts.
    """
    store = TableStore(spark, f"{work_dir}/warehouse")
    counts = (source.groupBy(utc_date("run_time").alias("run_date"), "check_name",
                             "check_status")
              .agg(F.count(F.lit(1)).cast("long").alias("row_count")))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, "gold", "quality_daily_counts")

    query = (counts.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(each_batch).trigger(availableNow=True).start())
    _run(query)
    if store.exists("gold", "quality_daily_counts"):
        return store.read("gold", "quality_daily_counts").select(
            "run_date", "check_name", "check_status", "row_count")
    return spark.createDataFrame([], COUNT_SCHEMA)


def quality_log_stream_counts(spark: SparkSession, data_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Daily counts per check and status, kept while the log streams in."""
    work_dir = work_dir or fresh_work_dir(spark, "log-stream")
    return stream_log_counts(spark, table_stream(spark, data_dir, "quality_log"), work_dir)


# Reference SQL (DuckDB): the streams' final results equal these batch queries.
PAGE_STREAM_INGEST_SQL = RELEASE_INGEST_SQL

QUALITY_LOG_STREAM_COUNTS_SQL = """
SELECT CAST(run_time AS DATE) AS run_date, check_name, check_status,
       CAST(count(*) AS BIGINT) AS row_count
FROM quality_log GROUP BY 1, 2, 3
"""
