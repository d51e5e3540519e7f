"""Landing and bronze jobs: daily snapshots into a Type 2 release history.

The merge key is ``uk_release_id`` (``<film id>_<release date>``); a slipped
release date therefore opens a new key rather than changing an old one.
A day's snapshot is first reduced to one row per key, the most recently
loaded, so the merge sees unique, non-NULL keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import row_fingerprint
from strata.operators import scd2
from strata.operators.latest import greatest_per_key
from strata.plans.inputs import Inputs, work_store
from strata.sources.history_table import DAY, HistoryTable
from strata.sources.schemas import CONTENT_COLUMNS, HISTORY_COLUMNS, LANDING_COLUMNS, RELEASE_HISTORY
from strata.sources.tables import TableStore, append_by_name, path_exists

MERGE_KEY = "uk_release_id"
# Rows loaded at the same time are compared by these columns in turn.
TIE_ORDER = ["movie_title", "release_date", "uk_release_id", "imdb_id_ref", "poster_url", "genres", "cast_members"]
LANDING_LAYER, LANDING_TABLE = "landing", "uk_releases"
BRONZE_LAYER, HISTORY_TABLE = "bronze", "release_history"

# DuckDB SQL of the day's deduplicated snapshot, shared by the test queries below.
LATEST_SNAPSHOT_DAY_SQL = "(SELECT max(snapshot_date) FROM release_snapshots)"


def dedup_snapshot_sql(day_sql: str = LATEST_SNAPSHOT_DAY_SQL) -> str:
    return f"""
SELECT uk_release_id, movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY uk_release_id
      ORDER BY loaded_at DESC, movie_title DESC NULLS LAST, release_date DESC NULLS LAST,
               imdb_id_ref DESC NULLS LAST, poster_url DESC NULLS LAST, genres DESC NULLS LAST,
               cast_members DESC NULLS LAST) AS rn
  FROM release_snapshots WHERE snapshot_date = {day_sql}) AS ranked
WHERE rn = 1
"""


SNAPSHOT_LATEST_PER_KEY_SQL = dedup_snapshot_sql()

_DIFFERS_SQL = " OR ".join(f"s.{c} IS DISTINCT FROM h.{c}" for c in CONTENT_COLUMNS)

CHANGED_RELEASE_KEYS_SQL = f"""
WITH s AS ({SNAPSHOT_LATEST_PER_KEY_SQL}),
     h AS (SELECT * FROM release_history WHERE is_current_uda)
SELECT DISTINCT s.uk_release_id FROM s JOIN h ON s.uk_release_id = h.uk_release_id
WHERE {_DIFFERS_SQL}
"""

NEW_RELEASE_ROWS_SQL = f"""
WITH s AS ({SNAPSHOT_LATEST_PER_KEY_SQL})
SELECT * FROM s WHERE uk_release_id NOT IN
  (SELECT uk_release_id FROM release_history WHERE is_current_uda)
"""

SCD2_EXPIRE_CHANGED_SQL = f"""
WITH c AS ({CHANGED_RELEASE_KEYS_SQL})
SELECT uk_release_id, movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members,
       valid_from_uda, CAST({LATEST_SNAPSHOT_DAY_SQL} - 1 AS DATE) AS valid_to_uda,
       false AS is_current_uda
FROM release_history WHERE is_current_uda AND uk_release_id IN (SELECT uk_release_id FROM c)
"""

BRONZE_HISTORY_MERGE_SQL = f"""
WITH s AS ({SNAPSHOT_LATEST_PER_KEY_SQL}),
     d AS (SELECT {LATEST_SNAPSHOT_DAY_SQL} AS d),
     c AS ({CHANGED_RELEASE_KEYS_SQL}),
     cur AS (SELECT DISTINCT uk_release_id FROM release_history WHERE is_current_uda)
SELECT uk_release_id, movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members,
       valid_from_uda,
       CASE WHEN is_current_uda AND uk_release_id IN (SELECT uk_release_id FROM c)
            THEN CAST((SELECT d FROM d) - 1 AS DATE) ELSE valid_to_uda END AS valid_to_uda,
       CASE WHEN is_current_uda AND uk_release_id IN (SELECT uk_release_id FROM c)
            THEN false ELSE is_current_uda END AS is_current_uda
FROM release_history
UNION ALL
SELECT s.*, (SELECT d FROM d) AS valid_from_uda, CAST(NULL AS DATE) AS valid_to_uda,
       true AS is_current_uda
FROM s
WHERE s.uk_release_id IN (SELECT uk_release_id FROM c)
   OR s.uk_release_id NOT IN (SELECT uk_release_id FROM cur)
"""

SCD2_INITIAL_LOAD_SQL = f"""
SELECT s.*, {LATEST_SNAPSHOT_DAY_SQL} AS valid_from_uda, CAST(NULL AS DATE) AS valid_to_uda,
       true AS is_current_uda
FROM ({SNAPSHOT_LATEST_PER_KEY_SQL}) AS s
"""

SNAPSHOT_ROW_FINGERPRINT_SQL = f"""
SELECT uk_release_id,
       md5(coalesce(movie_title, '') || coalesce(strftime(release_date, '%Y-%m-%d'), '')
           || coalesce(imdb_id_ref, '') || coalesce(poster_url, '') || coalesce(genres, '')
           || coalesce(cast_members, '')) AS fingerprint
FROM ({SNAPSHOT_LATEST_PER_KEY_SQL}) AS s
"""

HISTORY_APPEND_BY_NAME_SQL = f"""
SELECT * FROM release_history
UNION ALL
SELECT s.*, CAST(NULL AS DATE), CAST(NULL AS DATE), CAST(NULL AS BOOLEAN)
FROM ({SNAPSHOT_LATEST_PER_KEY_SQL}) AS s
"""

LANDING_SNAPSHOT_LOAD_SQL = f"""
SELECT {', '.join(LANDING_COLUMNS)} FROM release_snapshots
WHERE snapshot_date = {LATEST_SNAPSHOT_DAY_SQL}
"""

CURRENT_HISTORY_ROWS_SQL = "SELECT * FROM release_history WHERE is_current_uda"

UPCOMING_CURRENT_RELEASES_SQL = """
SELECT * FROM release_history
WHERE is_current_uda
  AND release_date >= (SELECT max(valid_from_uda) + 1 FROM release_history)
"""

HISTORY_AS_OF_DATE_SQL = """
WITH t AS (SELECT max(valid_from_uda) AS t FROM release_history)
SELECT h.* FROM release_history h, t
WHERE h.valid_from_uda <= t.t AND (h.valid_to_uda IS NULL OR h.valid_to_uda >= t.t)
"""

HISTORY_INTEGRITY_REPORT_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM release_history),
     spans AS (SELECT * FROM r WHERE valid_from_uda IS NOT NULL
               AND (valid_to_uda IS NULL OR valid_to_uda >= valid_from_uda)),
     pairs AS (
       SELECT a.uk_release_id, count(*) AS overlap_pairs
       FROM spans a JOIN spans b ON a.uk_release_id = b.uk_release_id AND a.rid < b.rid
       WHERE greatest(a.valid_from_uda, b.valid_from_uda)
             <= least(coalesce(a.valid_to_uda, DATE '9999-12-31'),
                      coalesce(b.valid_to_uda, DATE '9999-12-31'))
       GROUP BY 1),
     counts AS (
       SELECT uk_release_id,
              count(*) FILTER (WHERE is_current_uda) AS current_rows,
              count(*) FILTER (WHERE valid_to_uda < valid_from_uda) AS inverted_rows,
              count(*) FILTER (WHERE is_current_uda IS DISTINCT FROM (valid_to_uda IS NULL))
                AS flag_mismatches
       FROM release_history GROUP BY 1)
SELECT c.uk_release_id, CAST(current_rows AS BIGINT) AS current_rows,
       CAST(inverted_rows AS BIGINT) AS inverted_rows,
       CAST(coalesce(p.overlap_pairs, 0) AS BIGINT) AS overlap_pairs,
       CAST(flag_mismatches AS BIGINT) AS flag_mismatches
FROM counts c LEFT JOIN pairs p USING (uk_release_id)
WHERE current_rows > 1 OR inverted_rows > 0 OR coalesce(p.overlap_pairs, 0) > 0
   OR flag_mismatches > 0
"""

HISTORY_REPAIR_SQL = f"""
WITH h AS (SELECT * FROM release_history WHERE valid_to_uda IS NULL OR valid_to_uda >= valid_from_uda),
     days AS (SELECT uk_release_id, valid_from_uda AS day FROM h
              UNION SELECT uk_release_id, valid_to_uda + 1 FROM h WHERE valid_to_uda IS NOT NULL),
     shown AS (
       SELECT d.uk_release_id, d.day, h.valid_from_uda IS NOT NULL AS held, {", ".join(f"h.{c}" for c in CONTENT_COLUMNS)}
       FROM days d LEFT JOIN h ON h.uk_release_id = d.uk_release_id AND h.valid_from_uda <= d.day
            AND (h.valid_to_uda IS NULL OR h.valid_to_uda >= d.day)
       QUALIFY row_number() OVER (PARTITION BY d.uk_release_id, d.day ORDER BY h.valid_from_uda DESC NULLS LAST,
                                  {", ".join(f"h.{c} DESC NULLS LAST" for c in CONTENT_COLUMNS)}) = 1),
     turns AS (SELECT * FROM shown QUALIFY row(held, {", ".join(CONTENT_COLUMNS)}) IS DISTINCT FROM
                 lag(row(held, {", ".join(CONTENT_COLUMNS)})) OVER (PARTITION BY uk_release_id ORDER BY day)),
     runs AS (SELECT *, lead(day) OVER (PARTITION BY uk_release_id ORDER BY day) - 1 AS last_day FROM turns)
SELECT uk_release_id, movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members,
       day AS valid_from_uda, last_day AS valid_to_uda, last_day IS NULL AS is_current_uda
FROM runs WHERE held
"""

MERGE_RULE_SELECTION_SQL = """
SELECT target_schema, target_table, merge_key,
       CASE WHEN merge_pattern = 'SCD2' AND merge_key IS NOT NULL THEN 'merge'
            WHEN merge_pattern = 'SCD2' THEN 'invalid' ELSE 'ignore' END AS action
FROM merge_rules
"""

RELEASE_DATE_SLIPS_SQL = """
WITH f AS (
  SELECT imdb_id_ref, count(DISTINCT release_date) AS date_count,
         arg_min(release_date, (snapshot_date, loaded_at, release_date)) AS first_release_date,
         arg_max(release_date, (snapshot_date, loaded_at, release_date)) AS last_release_date
  FROM release_snapshots WHERE imdb_id_ref IS NOT NULL GROUP BY 1)
SELECT imdb_id_ref, CAST(date_count AS BIGINT) AS date_count, first_release_date,
       last_release_date, CAST(last_release_date - first_release_date AS INTEGER) AS slip_days
FROM f WHERE date_count > 1
"""


def latest_per_merge_key(snapshot_rows: DataFrame, keys: list[str] | None = None,
                         extra_keys: list[str] | None = None) -> DataFrame:
    """One row per merge key (within ``extra_keys``, e.g. the snapshot day): the
    latest ``loaded_at``, ties to the greatest content, NULL lowest."""
    keys = list(extra_keys or []) + (keys or [MERGE_KEY])
    order = ["loaded_at"] + [c for c in TIE_ORDER if c not in keys]
    return greatest_per_key(snapshot_rows.select(*keys, *order), keys, order, [])


def day_source(inputs: Inputs, d: _dt.date, keys: list[str] | None = None) -> DataFrame:
    """The day-``d`` snapshot reduced to one row per key, as the seven landing columns."""
    rows = inputs.snapshots.where(F.col("snapshot_date") == F.lit(d))
    return with_keys(latest_per_merge_key(rows, keys), keys or [MERGE_KEY]).select(*LANDING_COLUMNS)


def with_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without those that lack a key: NULL names nothing that could be merged."""
    return rows.dropna(subset=keys)


def _day(inputs: Inputs, d: _dt.date | None) -> _dt.date:
    return d or inputs.snapshot_run_day()


def snapshot_latest_per_key(spark: SparkSession, data_dir: str,
                            d: _dt.date | None = None) -> DataFrame:
    """The day's snapshot reduced to one row per merge key, latest load first."""
    inputs = Inputs(spark, data_dir)
    rows = inputs.snapshots.where(F.col("snapshot_date") == F.lit(_day(inputs, d)))
    return latest_per_merge_key(rows).select(*LANDING_COLUMNS)


def landing_snapshot_load(spark: SparkSession, data_dir: str, d: _dt.date | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Replace the landing table with the rows of the latest snapshot day on or
    before ``d``, as they came (a bag).  Without such a day no rows are returned
    and the old table stays."""
    inputs = Inputs(spark, data_dir)
    d = _day(inputs, d)
    store = store or work_store(spark, "landing")
    snaps = inputs.snapshots
    day = snaps.where(F.col("snapshot_date") <= F.lit(d)).agg(F.max("snapshot_date")).first()[0]
    if day is None:
        return snaps.select(*LANDING_COLUMNS).limit(0)
    rows = snaps.where(F.col("snapshot_date") == F.lit(day)).select(*LANDING_COLUMNS)
    store.replace(rows, LANDING_LAYER, LANDING_TABLE)
    return store.read(LANDING_LAYER, LANDING_TABLE)


def scd2_initial_load(spark: SparkSession, data_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Create a history from a first snapshot: every row opens on ``d``."""
    inputs = Inputs(spark, data_dir)
    d = _day(inputs, d)
    store = work_store(spark, "bronze")
    history = scd2.initial_history(day_source(inputs, d), d)
    if store.replace_if_rows(history, BRONZE_LAYER, HISTORY_TABLE):
        return store.read(BRONZE_LAYER, HISTORY_TABLE).select(*HISTORY_COLUMNS)
    return history.limit(0)


def changed_release_keys(spark: SparkSession, data_dir: str,
                         d: _dt.date | None = None) -> DataFrame:
    """Merge keys whose current history content differs from the day's snapshot."""
    inputs = Inputs(spark, data_dir)
    return scd2.changed_keys(inputs.history, day_source(inputs, _day(inputs, d)), [MERGE_KEY])


def new_release_rows(spark: SparkSession, data_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Snapshot rows whose merge key has no current version in the history."""
    inputs = Inputs(spark, data_dir)
    return scd2.unmatched_rows(inputs.history, day_source(inputs, _day(inputs, d)), [MERGE_KEY])


def scd2_expire_changed(spark: SparkSession, data_dir: str,
                        d: _dt.date | None = None) -> DataFrame:
    """Current versions of changed keys, closed the day before ``d``."""
    inputs = Inputs(spark, data_dir)
    d = _day(inputs, d)
    return scd2.expire_changed(inputs.history, day_source(inputs, d), [MERGE_KEY], d)


def merge_day(history: DataFrame, source: DataFrame, d: _dt.date, compare: str = "columns",
              keys: list[str] | None = None) -> DataFrame:
    """Validated merge of one day's deduplicated source into a history, by ``keys``."""
    scd2.check_merge_date(history, d)
    return scd2.merge(history, source, keys or [MERGE_KEY], d, compare)


def history_table(store: TableStore) -> HistoryTable:
    """The release history that merges add to in ``store``."""
    return HistoryTable(store.spark, store.table_dir(BRONZE_LAYER, HISTORY_TABLE), RELEASE_HISTORY,
                        scd2.IS_CURRENT)


def stored_history(store: TableStore, before: DataFrame) -> DataFrame:
    """The history as the last merge left it in ``store``, or ``before`` where none has run."""
    stored = history_table(store).read()
    return (before if stored is None else stored).select(*HISTORY_COLUMNS)


def merge_into_table(table: HistoryTable, before: DataFrame, source: DataFrame, keys: list[str], d: _dt.date,
                     compare: str = "columns") -> DataFrame:
    """Merge one day's source by ``keys`` into a stored history, which starts from ``before``; returns the whole history.

    Only current versions and those that the day closes are written; the first merge also brings the
    closed versions of ``before``.  A day that is merged again keeps what it closed the first time.
    """
    last = table.last_day()
    history = before if last is None else table.read(last)
    scd2.check_merge_date(history, d)
    merged = (scd2.merge if last is None else scd2.merge_current)(history, source, keys, d, compare)
    if last == d:
        merged = merged.unionByName(scd2.closed_rows(table.rows().where(F.col(DAY) == F.lit(d))).drop(DAY))
    table.add(merged, d)
    return table.read(d)


def merge_into_store(store: TableStore, before: DataFrame, source: DataFrame, d: _dt.date,
                     compare: str = "columns") -> DataFrame:
    """Merge one day's source into the release history in ``store``, which starts from ``before``."""
    return merge_into_table(history_table(store), before.select(*HISTORY_COLUMNS), source, [MERGE_KEY], d, compare)


def bronze_history_merge(spark: SparkSession, data_dir: str, d: _dt.date | None = None,
                         compare: str = "columns", store: TableStore | None = None) -> DataFrame:
    """Merge the day's snapshot into the history; a ``store`` used before carries its history on."""
    inputs = Inputs(spark, data_dir)
    d = _day(inputs, d)
    return merge_into_store(store or work_store(spark, "bronze"), inputs.history, day_source(inputs, d), d, compare)


def snapshot_row_fingerprint(spark: SparkSession, data_dir: str,
                             d: _dt.date | None = None) -> DataFrame:
    """Each deduplicated snapshot row's content fingerprint (the hash change test)."""
    inputs = Inputs(spark, data_dir)
    src = day_source(inputs, _day(inputs, d))
    return src.select(MERGE_KEY, row_fingerprint(*CONTENT_COLUMNS).alias("fingerprint"))


def history_append_by_name(spark: SparkSession, data_dir: str,
                           d: _dt.date | None = None) -> DataFrame:
    """Append the day's deduplicated rows to the history by name, validity empty."""
    inputs = Inputs(spark, data_dir)
    d = _day(inputs, d)
    history = inputs.history
    rows = day_source(inputs, d)
    combined = append_by_name(history.limit(0), rows)
    store = work_store(spark, "bronze")
    store.replace(history, BRONZE_LAYER, HISTORY_TABLE)
    store.append(combined, BRONZE_LAYER, HISTORY_TABLE)
    return store.read(BRONZE_LAYER, HISTORY_TABLE).select(*HISTORY_COLUMNS)


def current_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current versions of the history (a NULL flag is not current)."""
    return scd2.current_rows(Inputs(spark, data_dir).history)


def upcoming_current_releases(spark: SparkSession, data_dir: str,
                              as_of: _dt.date | None = None) -> DataFrame:
    """Current versions whose release date is on or after the run day."""
    inputs = Inputs(spark, data_dir)
    as_of = as_of or inputs.history_run_day()
    return scd2.current_rows(inputs.history).where(F.col("release_date") >= F.lit(as_of))


def history_as_of_date(spark: SparkSession, data_dir: str, t: _dt.date | None = None) -> DataFrame:
    """The versions valid on day ``t`` (default: the newest version start)."""
    inputs = Inputs(spark, data_dir)
    if t is None:
        t = inputs.history_run_day() - _dt.timedelta(days=1)
    return scd2.as_of_date(inputs.history, t)


def history_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keys breaking the Type 2 rules, with a count per kind of break."""
    return scd2.integrity_report(Inputs(spark, data_dir).history, [MERGE_KEY])


def history_repair(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the history mended: no inverted or overlapping versions, and flags that agree with the end dates.

    Days on which a key had one version keep it; where several held, the newest stays.
    """
    store = store or work_store(spark, "repair")
    store.replace(scd2.repaired(Inputs(spark, data_dir).history, [MERGE_KEY]), BRONZE_LAYER, HISTORY_TABLE)
    return store.read(BRONZE_LAYER, HISTORY_TABLE)


def release_date_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, first and latest announced release date and distinct dates seen."""
    snaps = Inputs(spark, data_dir).snapshots.where(F.col("imdb_id_ref").isNotNull())
    order = F.struct("snapshot_date", "loaded_at", "release_date")
    per_film = snaps.groupBy("imdb_id_ref").agg(
        F.countDistinct("release_date").cast("long").alias("date_count"),
        F.min(order)["release_date"].alias("first_release_date"),
        F.max(order)["release_date"].alias("last_release_date"))
    return (per_film.where(F.col("date_count") > 1)
            .withColumn("slip_days", F.datediff("last_release_date", "first_release_date")
                        .cast("int")))


def release_date_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, every day on which its announced release date changed.

    A film's date on a snapshot day is the one on its most recently loaded
    row that day (ties to the later date).  Rows are first reduced to one per
    (film, day) by a grouped aggregate, which combines on each task, so the
    per-film window afterwards holds one row per day however many rows a
    busy film has.  One output row per change: the day it was seen, the
    previous and the new date, and the shift in days.
    """
    snaps = Inputs(spark, data_dir).snapshots.where(F.col("imdb_id_ref").isNotNull())
    per_day = (snaps.groupBy("imdb_id_ref", "snapshot_date")
               .agg(F.max(F.struct("loaded_at", "release_date"))["release_date"]
                    .alias("release_date")))
    by_day = Window.partitionBy("imdb_id_ref").orderBy("snapshot_date")
    changes = per_day.select("imdb_id_ref", "snapshot_date",
                             F.lag("release_date").over(by_day).alias("previous_release_date"),
                             "release_date")
    return (changes.where(F.col("previous_release_date").isNotNull()
                          & (F.col("previous_release_date") != F.col("release_date")))
            .withColumn("shift_days",
                        F.datediff("release_date", "previous_release_date").cast("int")))


RELEASE_DATE_CHANGE_LOG_SQL = """
WITH per_day AS (
  SELECT imdb_id_ref, snapshot_date, arg_max(release_date, (loaded_at, release_date)) AS release_date
  FROM release_snapshots WHERE imdb_id_ref IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT imdb_id_ref, snapshot_date,
         lag(release_date) OVER (PARTITION BY imdb_id_ref ORDER BY snapshot_date)
           AS previous_release_date,
         release_date
  FROM per_day)
SELECT imdb_id_ref, snapshot_date, previous_release_date, release_date,
       CAST(release_date - previous_release_date AS INTEGER) AS shift_days
FROM c WHERE previous_release_date IS NOT NULL AND previous_release_date <> release_date
"""


# ---------------------------------------------------------------- replay

def stage_daily_sources(inputs: Inputs, store: TableStore) -> list[_dt.date]:
    """Reduce every snapshot day to one row per key in one pass, written by day
    so that each replayed day reads only its own partition; returns the days."""
    store.replace(daily_sources(inputs), "work", "daily_sources", partition_by=["snapshot_date"])
    days = store.read("work", "daily_sources").select("snapshot_date").distinct()
    return sorted(r[0] for r in days.collect())


def last_merged_day(store: TableStore) -> _dt.date | None:
    """The snapshot day the stored history was last merged with, if any."""
    return history_table(store).last_day()


def publish_days(table: HistoryTable, before: DataFrame, sources: DataFrame, days: list[_dt.date],
                 stop_after: _dt.date | None = None, compare: str = "columns", keys: list[str] | None = None) -> None:
    """Merge ``days`` (ascending) by ``keys`` into a stored history, which starts from ``before``.

    ``sources`` holds one row per ``snapshot_date`` and key.  All days are replayed in one pass (:func:`strata.operators.scd2.replay_versions`,
    checkpointed once); what each day leaves current or closes is then a filter and projection of
    those rows, so publishing a day costs one narrow write, not a merge.
    """
    if not days:
        return
    last = table.last_day()
    history = before if last is None else table.read(last)
    scd2.check_merge_date(history, days[0])
    if last is not None:
        history = scd2.current_rows(history)
    versions, _ = scd2.replay_versions(history, sources.where(F.col("snapshot_date").isin(days)), keys or [MERGE_KEY],
                                       "snapshot_date", compare)
    versions = versions.checkpoint(eager=True)
    for d in days:
        table.add(scd2.history_on(versions, d) if last is None else scd2.merged_on(versions, d), d)
        last = d
        if stop_after is not None and d >= stop_after:
            break


def replayed_into(table: HistoryTable, sources: DataFrame, keys: list[str]) -> DataFrame:
    """The history that merging ``sources`` day by day by ``keys`` creates from nothing, computed in one pass and stored in ``table``."""
    spark = sources.sparkSession
    versions, status = scd2.replay_versions(spark.createDataFrame([], RELEASE_HISTORY), sources, keys, "snapshot_date")
    last = status.agg(F.max("snapshot_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], RELEASE_HISTORY)
    table.add(scd2.history_on(versions, last), last)
    return table.read(last)


def replay_history(spark: SparkSession, inputs: Inputs, store: TableStore,
                   stop_after: _dt.date | None = None, with_stats: bool = False,
                   compare: str = "columns", day_by_day: bool = False) -> list:
    """Merge every snapshot day, oldest first, into the history kept in ``store``.

    What changed is written after each day, in a folder that names the day; a rerun
    with the same store resumes after the last day written, from the history
    of then.  A day whose write stopped half way is replayed from the history of the day before.

    By default the pending days are replayed in one pass and each day's
    history is published from it.  ``day_by_day`` (implied by ``with_stats``,
    which also returns per-day statistics rows) runs one merge per day
    instead: the plain definition the single pass must equal.
    """
    if not store.exists("work", "daily_sources"):
        stage_daily_sources(inputs, store)
    sources = store.read("work", "daily_sources")
    days = sorted(r[0] for r in sources.select("snapshot_date").distinct().collect())
    done = last_merged_day(store)
    pending = [d for d in days if done is None or d > done]
    if not (with_stats or day_by_day):
        publish_days(history_table(store), inputs.history, sources, pending, stop_after, compare)
        return []
    stats = []
    for d in pending:
        source = sources.where(F.col("snapshot_date") == F.lit(d)).select(*LANDING_COLUMNS)
        if with_stats:
            row = scd2.merge_stats(stored_history(store, inputs.history), source, [MERGE_KEY], compare).first()
            stats.append((d, *row))
        merge_into_store(store, inputs.history, source, d, compare)
        if stop_after is not None and d >= stop_after:
            break
    return stats


def history_backfill(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                     stop_after: _dt.date | None = None) -> DataFrame:
    """Replay every snapshot day into the history; the history after the last day."""
    store = store or work_store(spark, "backfill")
    inputs = Inputs(spark, data_dir)
    replay_history(spark, inputs, store, stop_after=stop_after)
    return stored_history(store, inputs.history)


def daily_sources(inputs: Inputs, first: _dt.date | None = None, last: _dt.date | None = None,
                  keys: list[str] | None = None) -> DataFrame:
    """Every snapshot day, or those from ``first`` to ``last``, reduced to one row per merge key (all days in one pass)."""
    rows, keys = inputs.snapshots, keys or [MERGE_KEY]
    if first and last:
        rows = rows.where(F.col("snapshot_date").between(F.lit(first), F.lit(last)))
    return with_keys(latest_per_merge_key(rows, keys, ["snapshot_date"]), keys).select("snapshot_date", *LANDING_COLUMNS)


def history_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replayed day: changed, new, unchanged and absent keys, current rows after.

    Computed in one pass over all days (see :func:`strata.operators.scd2.replay`),
    equal to replaying day by day.
    """
    inputs = Inputs(spark, data_dir)
    scd2.check_merge_date(inputs.history, inputs.snapshots.agg(F.min("snapshot_date")).first()[0])
    _, stats = scd2.replay(inputs.history, daily_sources(inputs), [MERGE_KEY], "snapshot_date")
    return stats


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after replaying every snapshot day, computed in one pass.

    Same rows as :func:`history_backfill`, without writing a version per day:
    the choice when a whole backfill is rebuilt at once.
    """
    inputs = Inputs(spark, data_dir)
    scd2.check_merge_date(inputs.history, inputs.snapshots.agg(F.min("snapshot_date")).first()[0])
    rebuilt, _ = scd2.replay(inputs.history, daily_sources(inputs), [MERGE_KEY], "snapshot_date")
    return rebuilt.select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- rules

def merge_rule_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merge rule: ``merge`` (pattern exactly SCD2 with a key), ``invalid``
    (SCD2 without a key) or ``ignore`` (any other pattern, NULL included)."""
    rules = Inputs(spark, data_dir).merge_rules
    scd2_rule = F.col("merge_pattern") == F.lit("SCD2")
    action = (F.when(scd2_rule & F.col("merge_key").isNotNull(), F.lit("merge"))
              .when(scd2_rule, F.lit("invalid")).otherwise(F.lit("ignore")))
    return rules.select("target_schema", "target_table", "merge_key", action.alias("action"))


def merge_rule_source(rows: DataFrame, key: str, d: _dt.date) -> DataFrame:
    """What a rule merges on day ``d`` from any table with its ``key``: one row per key that isn't NULL, without the load's own columns.

    A table with a ``snapshot_date`` gives the rows of that day.  The latest ``loaded_at`` wins, if there is one, then the greatest content.
    """
    if "snapshot_date" in rows.columns:
        rows = rows.where(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
    content = [c for c in rows.columns if c != "loaded_at"]
    order = [c for c in ["loaded_at", *TIE_ORDER, *content] if c in rows.columns and c != key]
    return with_keys(greatest_per_key(rows, [key], list(dict.fromkeys(order)), []), [key]).select(*content)


def bronze_rules_run(spark: SparkSession, data_dir: str, d: _dt.date | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """Run the history merge for every applicable rule; one outcome row per rule.

    A rule's source is a stored table of the data folder; a source that does
    not exist, or lacks the rule's key, skips its rule.  A target that an earlier run left in ``store`` is continued.  Otherwise the release history
    starts from the stored history, and any other target is initialised.
    The rules table is configuration (a handful of rows), so it is read to the
    driver and each rule becomes its own distributed merge.
    """
    inputs = Inputs(spark, data_dir)
    d = _day(inputs, d)
    store = store or work_store(spark, "rules")
    rules = (merge_rule_selection(spark, data_dir).where(F.col("action") == "merge")
             .join(inputs.merge_rules.select("target_schema", "target_table", "source_schema",
                                             "source_table"),
                   ["target_schema", "target_table"]).collect())
    outcomes = []
    for rule in rules:
        target, key = (rule["target_schema"], rule["target_table"]), rule["merge_key"]
        found = path_exists(spark, f"{data_dir.rstrip('/')}/{rule['source_table']}.parquet")
        rows = inputs.table(rule["source_table"]) if found else None
        if rows is None or key not in rows.columns:
            outcomes.append((*target, "skipped", None))
            continue
        source = merge_rule_source(rows, key, d)
        first = scd2.initial_history(source, d)
        table = HistoryTable(spark, store.table_dir(*target), T.StructType([T.StructField(f.name, f.dataType) for f in first.schema]),
                             scd2.IS_CURRENT)
        given = target == (BRONZE_LAYER, HISTORY_TABLE)
        status = "merged" if given or table.last_day() is not None else "initialised"
        before = inputs.history if given else first.limit(0)
        outcomes.append((*target, status, merge_into_table(table, before, source, [key], d).count()))
    schema = "target_schema string, target_table string, status string, rows_after bigint"
    return spark.createDataFrame(outcomes, schema)
