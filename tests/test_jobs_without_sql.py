"""Jobs whose rows carry a run time or a run's own outcome, checked field by field."""

from __future__ import annotations

from collections import Counter

from compare import rows_of_spark
from tables import duck
from strata.plans import calendar, history, publish, quality, refresh
from strata.plans.history import dedup_snapshot_sql

LATEST_DAY = "(SELECT max(snapshot_date) FROM release_snapshots)"


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def scalar(con, sql):
    return con.execute(sql).fetchone()[0]


def test_duplicate_checks_count_like_sql(spark, sf001):
    con = duck(sf001)
    day_rows = f"SELECT * FROM release_snapshots WHERE snapshot_date = {LATEST_DAY}"
    rows = scalar(con, f"SELECT count(*) FROM ({day_rows})")
    distinct_rows = scalar(con, f"SELECT count(*) FROM (SELECT DISTINCT * FROM ({day_rows}))")
    distinct_keys = scalar(con, f"SELECT count(DISTINCT uk_release_id) FROM ({day_rows})")
    r = one(quality.check_duplicate_rows(spark, sf001))
    assert (r["check_name"], r["stage"], r["target_table_name"], r["source_table_name"]) == (
        "Duplicate Row Check", "Landing", "release_snapshots", "N/A")
    assert r["actual_1"] == rows - distinct_rows and r["actual_2"] is None
    k = one(quality.check_duplicate_keys(spark, sf001))
    assert k["actual_1"] == rows - distinct_keys
    assert k["log_message"] in (f"Found {rows - distinct_keys} duplicate keys on ['uk_release_id']",
                                "Unique keys confirmed on ['uk_release_id']")


def test_row_count_check_compares_prior_dimension_with_history_films(spark, sf001):
    con = duck(sf001)
    prior = scalar(con, "SELECT count(*) FROM film_dim_prior")
    films = scalar(con, "SELECT count(DISTINCT imdb_id_ref) FROM release_history "
                        "WHERE is_current_uda AND imdb_id_ref IS NOT NULL")
    r = one(quality.check_row_count_match(spark, sf001))
    assert (r["actual_1"], r["actual_2"]) == (prior, films)
    assert r["check_status"] == ("PASS" if prior == films else "FAIL")
    assert r["source_table_name"] == "film_dim_prior"


def test_calendar_day_count_passes(spark, sf001):
    r = one(calendar.calendar_day_count_check(spark, sf001))
    assert r["check_status"] == "PASS" and r["actual_1"] == r["actual_2"]
    assert r["log_message"] == "Row count matches calculation"
    assert "job_name" not in r.asDict()


def test_rules_run_outcomes(spark, sf001):
    con = duck(sf001)
    out = {(r["target_schema"], r["target_table"]): (r["status"], r["rows_after"])
           for r in history.bronze_rules_run(spark, sf001).collect()}
    merged = scalar(con, f"SELECT count(*) FROM ({history.BRONZE_HISTORY_MERGE_SQL})")
    initial = scalar(con, f"SELECT count(*) FROM ({dedup_snapshot_sql()})")
    assert out == {
        ("bronze", "release_history"): ("merged", merged),
        ("bronze", "uk_releases"): ("skipped", None),
        ("bronze", "festival_screenings"): ("skipped", None),
        ("bronze", "release_history_copy"): ("initialised", initial),
    }


def test_log_append_keeps_every_earlier_row(spark, sf001):
    from strata.plans.inputs import Inputs
    before = Counter(rows_of_spark(Inputs(spark, sf001).quality_log))
    after = Counter(rows_of_spark(quality.quality_log_append(spark, sf001)))
    assert sum(after.values()) == sum(before.values()) + 2
    assert not (before - after)


def test_published_views_on_the_stored_specs(spark, sf001):
    out = {r["target_view_name"]: (r["status"], r["column_names"])
           for r in publish.gold_views_publish(spark, sf001).collect()}
    assert out["Broken Width"] == ("skipped", None)
    assert out["Missing Column"] == ("skipped", None)
    assert out["Weekend Releases"] == ("created", ["sk_date", "Date", "Month"])
    assert sum(1 for s, _ in out.values() if s == "created") == 8
    weekend = spark.table("Weekend_Releases").collect()
    assert weekend and all(r["Month"] for r in weekend)


def test_daily_refresh_runs_every_step(spark, sf0001):
    steps = {r["name"]: r["rows"] for r in refresh.daily_warehouse_refresh(spark, sf0001).collect()}
    assert steps["fact"] == steps["film dimension"] > 0
    assert 0 < steps["release report"] <= 20
    assert steps["views"] == 8
    assert steps["quality log"] > steps["seed quality log"]
