"""Quality jobs: landing checks, the load gate, log summaries and quarantine.

Checks produce rows in the quality-log schema; the gate logs every check of
a load before deciding, and only a fully passing load is written.  Summaries
read the append-only log, which may hold rows stored out of time order and
statuses in mixed case.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_date, utc_midnight
from strata.functions.text import release_key
from strata.operators import quality
from strata.plans.calendar import CALENDAR_START, CALENDAR_TABLE, build_calendar, calendar_end
from strata.plans.dimensions import FILM_ID, FILM_KEY, latest_films
from strata.plans.history import LANDING_LAYER, LANDING_TABLE, MERGE_KEY
from strata.plans.inputs import Inputs, work_store
from strata.session import shared_dir
from strata.sources.schemas import LANDING_COLUMNS, QUALITY_LOG_COLUMNS, SNAPSHOT_COLUMNS
from strata.sources.tables import TableStore

LANDING_STAGE, SNAPSHOT_TABLE = "Landing", "release_snapshots"
RECENT_DAYS = 7
CHECK = ["target_table_name", "check_name"]


def _day_rows(inputs: Inputs, d: _dt.date | None) -> tuple[_dt.date, DataFrame]:
    d = d or inputs.snapshot_run_day()
    return d, inputs.snapshots.where(F.col("snapshot_date") == F.lit(d))


def check_row_count_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count check of the previous film dimension against the films of the history."""
    inputs = Inputs(spark, data_dir)
    return quality.row_count_match(inputs.film_dim, latest_films(inputs.history),
                                   "check_row_count_match", "Silver", "film_release_dim",
                                   "film_dim_prior")


def check_duplicate_rows(spark: SparkSession, data_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Surplus copies of identical rows in the day's landing snapshot."""
    _, rows = _day_rows(Inputs(spark, data_dir), d)
    return quality.duplicate_rows(rows, "check_duplicate_rows", LANDING_STAGE, SNAPSHOT_TABLE)


def check_duplicate_keys(spark: SparkSession, data_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Surplus rows per merge key in the day's landing snapshot."""
    _, rows = _day_rows(Inputs(spark, data_dir), d)
    return quality.duplicate_keys(rows, [MERGE_KEY], "check_duplicate_keys", LANDING_STAGE,
                                  SNAPSHOT_TABLE)


def gate_landing_load(store: TableStore, day_rows: DataFrame,
                      job_name: str = "load_landing") -> DataFrame:
    """Run both duplicate checks on one materialised candidate, log both, and
    replace the landing table only when both pass; raises otherwise."""
    candidate = day_rows.checkpoint(eager=True)
    logged = quality.run_gate(store, [
        quality.duplicate_rows(candidate, job_name, LANDING_STAGE, SNAPSHOT_TABLE),
        quality.duplicate_keys(candidate, [MERGE_KEY], job_name, LANDING_STAGE, SNAPSHOT_TABLE),
    ])
    store.replace(candidate.select(*LANDING_COLUMNS), LANDING_LAYER, LANDING_TABLE)
    return logged


def snapshot_quality_gate(spark: SparkSession, data_dir: str, d: _dt.date | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """The gate's two logged check rows with ``loaded``: whether the load went in.

    The gate itself raises on a failed check (see :func:`gate_landing_load`);
    this report returns what was logged either way.
    """
    _, rows = _day_rows(Inputs(spark, data_dir), d)
    store = store or work_store(spark, "landing-gate")
    try:
        logged = gate_landing_load(store, rows)
        loaded = True
    except quality.QualityCheckFailed as failed:
        logged = failed.logged
        loaded = False
    return logged.select(*QUALITY_LOG_COLUMNS, F.lit(loaded).alias("loaded"))


def quality_log_append(spark: SparkSession, data_dir: str, d: _dt.date | None = None) -> DataFrame:
    """The quality log after appending the day's two duplicate-check rows."""
    inputs = Inputs(spark, data_dir)
    _, rows = _day_rows(inputs, d)
    new_rows = quality.log_rows([
        quality.duplicate_rows(rows, "quality_log_append", LANDING_STAGE, SNAPSHOT_TABLE),
        quality.duplicate_keys(rows, [MERGE_KEY], "quality_log_append", LANDING_STAGE,
                               SNAPSHOT_TABLE),
    ])
    store = work_store(spark, "quality")
    store.replace(inputs.quality_log, "main", "quality_log")
    quality.append_to_log(store, new_rows)
    return store.read("main", "quality_log").select(*QUALITY_LOG_COLUMNS)


def warehouse_quality_audit(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Check every stored warehouse table without stopping anything: all results are logged, failed ones too, and returned.

    Each table is scanned once for all of its duplicate checks.
    """
    inputs, store, job = Inputs(spark, data_dir), store or work_store(spark, "audit"), "warehouse_quality_audit"
    shared_dir(spark)
    audited = [("release_snapshots", "Landing", [["snapshot_date", MERGE_KEY]]), ("release_history", "Bronze", [[MERGE_KEY, "valid_from_uda"]]),
               ("film_dim_prior", "Silver", [[FILM_ID], [FILM_KEY]]), ("actor_keys", "Silver", [["actor_name"], ["sk_actor"]])]
    checks = [check for name, stage, keys in audited for check in quality.duplicate_audit(inputs.table(name), keys, job, stage, name)]
    as_of = inputs.snapshot_run_day()
    checks += [quality.row_count_match(inputs.film_dim, latest_films(inputs.history), job, "Silver", "film_release_dim", "film_dim_prior"),
               quality.date_range_count(build_calendar(spark, as_of), CALENDAR_START, calendar_end(as_of), job, "Silver", CALENDAR_TABLE)]
    return quality.run_gate(store, checks, raise_on_failure=False)


def duplicate_surplus_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day: rows, repeated rows (all nine columns) and repeated keys."""
    snaps = Inputs(spark, data_dir).snapshots
    by_row = (snaps.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("snapshot_date")
              .agg(F.sum("_n").cast("long").alias("row_count"),
                   F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows")))
    by_key = (snaps.groupBy("snapshot_date", MERGE_KEY).agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("snapshot_date")
              .agg(F.sum(F.col("_n") - 1).cast("long").alias("repeated_keys")))
    return by_row.join(by_key, "snapshot_date").select(
        "snapshot_date", "row_count", "repeated_rows", "repeated_keys")


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day: all rows, rows without film id, late rows, past release dates."""
    snaps = Inputs(spark, data_dir).snapshots
    return snaps.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("imdb_id_ref").isNull()).cast("long").alias("null_film_rows"),
        F.count_if(utc_date("loaded_at") > F.col("snapshot_date")).cast("long").alias("late_rows"),
        F.count_if(F.col("release_date") < F.col("snapshot_date")).cast("long")
        .alias("past_release_rows"))


def quality_failures_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, check) over the whole log: runs, failures, errors, unknown
    statuses and the latest failure time."""
    log = Inputs(spark, data_dir).quality_log
    status = F.upper(F.trim(F.col("check_status")))
    failed = status == "FAIL"
    return log.groupBy("target_table_name", "check_name").agg(
        F.count(F.lit(1)).cast("long").alias("total_checks"),
        F.count_if(failed).cast("long").alias("failures"),
        F.count_if(status == "ERROR").cast("long").alias("errors"),
        F.count_if(F.col("check_status").isNull()).cast("long").alias("unknown_status"),
        F.max(F.when(failed, F.col("run_time"))).alias("last_failure_at"))


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each table kept failing a check, over how many runs, and when it passed again.

    Log rows of one table, check and time are one run, which failed if any of them did.  Runs are put together within each day
    first, so a check that runs all the time is spread over tasks and leaves few rows for the second step.
    """
    status = F.upper(F.trim(F.col("check_status")))
    runs = (Inputs(spark, data_dir).quality_log.where(status.isin("PASS", "FAIL", "ERROR"))
            .groupBy(*CHECK, F.col("run_time").alias("started_at")).agg(F.bool_or(status != "PASS").alias("bad"))
            .withColumns({"ended_at": F.col("started_at"), "runs": F.lit(1).cast("long"), "day": utc_date("started_at")}))
    stretches = _stretches(_stretches(runs, [*CHECK, "day"]), CHECK)
    follows = F.lead("started_at").over(Window.partitionBy(*CHECK).orderBy("started_at"))
    return stretches.withColumn("recovered_at", follows).where("bad").select(
        *CHECK, "started_at", F.col("ended_at").alias("last_failed_at"), "recovered_at", F.col("runs").alias("failed_runs"))


def _stretches(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs that follow each other within ``keys`` and are equally ``bad``, as one row."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    turned = F.coalesce((F.col("bad") != F.lag("bad").over(in_order)).cast("int"), F.lit(0))
    return (runs.withColumn("turned", turned).withColumn("stretch", F.sum("turned").over(in_order))
            .groupBy(*keys, "stretch", "bad").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                                  F.sum("runs").alias("runs")))


def recent_log(log: DataFrame, as_of: _dt.date, days: int = RECENT_DAYS) -> DataFrame:
    """Rows since 00:00 UTC of ``as_of - days`` (eight calendar dates for 7), no upper bound."""
    return log.where(F.col("run_time") >= utc_midnight(as_of - _dt.timedelta(days=days)))


def quality_log_recent(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """The trailing week of check results, newest first, as the report shows them."""
    inputs = Inputs(spark, data_dir)
    as_of = as_of or inputs.quality_run_day()
    return (recent_log(inputs.quality_log, as_of)
            .select("run_time", "check_name", "target_table_name", "check_status", "log_message")
            .orderBy(F.col("run_time").desc_nulls_last()))


def quality_status_summary(spark: SparkSession, data_dir: str,
                           as_of: _dt.date | None = None) -> DataFrame:
    """Rows per exact status over the trailing week; NULL statuses left out."""
    inputs = Inputs(spark, data_dir)
    as_of = as_of or inputs.quality_run_day()
    return (recent_log(inputs.quality_log, as_of).where(F.col("check_status").isNotNull())
            .groupBy("check_status").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .orderBy("check_status"))


def validate_snapshot_rows(snaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with ``reason``) of snapshot rows.

    Reasons, first failing test wins: ``null_film_id``, ``key_mismatch``,
    ``past_release``, ``repeated_row``.  Repeats are found by grouping on all
    columns (partial aggregation, so a row copied many times costs one row
    per map task) and every copy but one is set aside.
    """
    expected_key = release_key("imdb_id_ref", "release_date")
    reason = (F.when(F.col("imdb_id_ref").isNull(), F.lit("null_film_id"))
              .when(~F.col(MERGE_KEY).eqNullSafe(expected_key), F.lit("key_mismatch"))
              .when(F.col("release_date") < F.col("snapshot_date"), F.lit("past_release")))
    tagged = snaps.withColumn("reason", reason)
    failed_early = tagged.where(F.col("reason").isNotNull())
    grouped = (tagged.where(F.col("reason").isNull()).drop("reason")
               .groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    passing = grouped.select(*SNAPSHOT_COLUMNS)
    repeats = (grouped.where(F.col("_copies") > 1)
               .select(*SNAPSHOT_COLUMNS, F.explode(F.sequence(F.lit(2), F.col("_copies")))
                       .alias("_copy"))
               .select(*SNAPSHOT_COLUMNS, F.lit("repeated_row").alias("reason")))
    return passing, failed_early.select(*SNAPSHOT_COLUMNS, "reason").unionByName(repeats)


def snapshot_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid snapshot rows to landing and the others, with reasons, to quarantine."""
    passing, quarantined = validate_snapshot_rows(Inputs(spark, data_dir).snapshots)
    store = work_store(spark, "validation")
    store.replace(passing, "landing", "release_snapshots_valid")
    store.replace(quarantined, "quarantine", "release_snapshots")
    return store.read("quarantine", "release_snapshots").select(*SNAPSHOT_COLUMNS, "reason")


def approx_distinct_films_per_day(spark: SparkSession, data_dir: str,
                                  relative_sd: float = 0.01) -> DataFrame:
    """Per snapshot day: exact rows and a HyperLogLog++ estimate of distinct films.

    The sketch is mergeable, so it aggregates partially on each task and the
    shuffle carries one small register array per day and task.  A relative
    standard deviation of 1% keeps estimates well inside 5% of the truth.
    """
    snaps = Inputs(spark, data_dir).snapshots
    return snaps.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.approx_count_distinct("imdb_id_ref", rsd=relative_sd).cast("double")
        .alias("approx_films"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_SURPLUS_BY_DAY_SQL = """
WITH r AS (SELECT snapshot_date, count(*) AS n FROM release_snapshots
           GROUP BY ALL_COLUMNS_PLACEHOLDER),
     k AS (SELECT snapshot_date, uk_release_id, count(*) AS n FROM release_snapshots GROUP BY 1, 2)
SELECT r2.snapshot_date, r2.row_count, r2.repeated_rows, k2.repeated_keys
FROM (SELECT snapshot_date, CAST(sum(n) AS BIGINT) AS row_count,
             CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM r GROUP BY 1) r2
JOIN (SELECT snapshot_date, CAST(sum(n - 1) AS BIGINT) AS repeated_keys FROM k GROUP BY 1) k2
USING (snapshot_date)
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(SNAPSHOT_COLUMNS))

SNAPSHOT_ROW_COUNTS_SQL = """
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE imdb_id_ref IS NULL) AS BIGINT) AS null_film_rows,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) > snapshot_date) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE release_date < snapshot_date) AS BIGINT) AS past_release_rows
FROM release_snapshots GROUP BY 1
"""

QUALITY_FAILURES_BY_TABLE_SQL = """
SELECT target_table_name, check_name, CAST(count(*) AS BIGINT) AS total_checks,
       CAST(count(*) FILTER (WHERE upper(trim(check_status)) = 'FAIL') AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE upper(trim(check_status)) = 'ERROR') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE check_status IS NULL) AS BIGINT) AS unknown_status,
       max(run_time) FILTER (WHERE upper(trim(check_status)) = 'FAIL') AS last_failure_at
FROM quality_log GROUP BY 1, 2
"""

QUALITY_INCIDENTS_SQL = """
WITH runs AS (SELECT target_table_name, check_name, run_time, bool_or(upper(trim(check_status)) <> 'PASS') AS bad
              FROM quality_log WHERE upper(trim(check_status)) IN ('PASS', 'FAIL', 'ERROR') GROUP BY 1, 2, 3),
     placed AS (SELECT *, count(*) FILTER (WHERE NOT bad) OVER w AS passed,
                       min(run_time) FILTER (WHERE NOT bad) OVER (PARTITION BY target_table_name, check_name ORDER BY run_time
                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_pass
                FROM runs WINDOW w AS (PARTITION BY target_table_name, check_name ORDER BY run_time))
SELECT target_table_name, check_name, min(run_time) AS started_at, max(run_time) AS last_failed_at,
       min(next_pass) AS recovered_at, count(*) AS failed_runs
FROM placed WHERE bad GROUP BY target_table_name, check_name, passed
"""

_RECENT_SQL = """
SELECT * FROM quality_log
WHERE run_time >= CAST(CAST((SELECT max(run_time) FROM quality_log) AS DATE) - 7 AS TIMESTAMPTZ)
"""

QUALITY_LOG_RECENT_SQL = f"""
SELECT run_time, check_name, target_table_name, check_status, log_message
FROM ({_RECENT_SQL}) AS r ORDER BY run_time DESC NULLS LAST
"""

QUALITY_STATUS_SUMMARY_SQL = f"""
SELECT check_status, CAST(count(*) AS BIGINT) AS row_count
FROM ({_RECENT_SQL}) AS r WHERE check_status IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SNAPSHOT_VALIDATION_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT *, CASE
      WHEN imdb_id_ref IS NULL THEN 'null_film_id'
      WHEN uk_release_id IS DISTINCT FROM
           imdb_id_ref || '_' || strftime(release_date, '%Y-%m-%d') THEN 'key_mismatch'
      WHEN release_date < snapshot_date THEN 'past_release' END AS reason
  FROM release_snapshots),
r AS (SELECT * EXCLUDE (reason), row_number() OVER (
          PARTITION BY {", ".join(SNAPSHOT_COLUMNS)}) AS copy
      FROM t WHERE reason IS NULL)
SELECT * FROM t WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (copy), 'repeated_row' AS reason FROM r WHERE copy > 1
"""
