"""Quality checks and gates, view specs, schedules, labels and calendars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.text import has_url, ranked_label, safe_label
from strata.operators import quality
from strata.operators.schedule import due_counts_by_day, due_on
from strata.operators.star import date_dimension
from strata.operators.views import ViewSpec, publish_views
from strata.plans import quality as quality_jobs
from strata.plans.inputs import Inputs, work_store
from strata.plans.quality import recent_log


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_row_count_mismatch_message(spark):
    src = spark.range(3)
    tgt = spark.range(2)
    r = one(quality.row_count_match(src, tgt, "job", "Silver", "t"))
    assert (r["check_status"], r["log_message"]) == ("FAIL", "Mismatch: Source has 3, Target has 2")
    assert (r["actual_1"], r["actual_2"], r["threshold"], r["source_table_name"]) == (3, 2, 0,
                                                                                      "SourceData")


def test_duplicate_rows_count_surplus_with_nulls_equal(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    r = one(quality.duplicate_rows(df, "job", "Silver", "t"))
    assert (r["check_status"], r["log_message"], r["actual_2"]) == ("FAIL", "Found 3 duplicate rows",
                                                                    None)


def test_empty_table_has_unique_keys(spark):
    df = spark.createDataFrame([], "k int")
    r = one(quality.duplicate_keys(df, ["k"], "job", "Silver", "t"))
    assert (r["check_status"], r["log_message"]) == ("PASS", "Unique keys confirmed on ['k']")


def test_failed_gate_logs_every_check_and_leaves_target(spark, sf001):
    store = work_store(spark, "gate-test")
    rows = Inputs(spark, sf001).snapshots
    day = Inputs(spark, sf001).snapshot_run_day()
    with pytest.raises(quality.QualityCheckFailed):
        quality_jobs.gate_landing_load(store, rows.where(F.col("snapshot_date") == day))
    assert store.read("main", "quality_log").count() == 2
    assert not store.exists("landing", "uk_releases")


def test_passing_gate_writes(spark):
    store = work_store(spark, "gate-pass")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    quality.run_gate(store, [quality.duplicate_keys(df, ["k"], "job", "Silver", "t")])
    assert one(store.read("main", "quality_log"))["check_status"] == "PASS"


def test_trailing_window_starts_at_midnight(spark):
    log = spark.createDataFrame([(dt.datetime(2025, 12, 19, 0, 0),),
                                 (dt.datetime(2025, 12, 18, 23, 59),)], "run_time timestamp")
    kept = recent_log(log, dt.date(2025, 12, 26)).collect()
    assert [r[0] for r in kept] == [dt.datetime(2025, 12, 19, 0, 0)]


def test_gate_report_returns_rows_and_load_flag(spark, sf001):
    out = quality_jobs.snapshot_quality_gate(spark, sf001).collect()
    assert len(out) == 2 and {r["loaded"] for r in out} == {False}


def test_approximate_film_counts_are_within_five_percent(spark, sf001):
    approx = {r[0]: r[2] for r in quality_jobs.approx_distinct_films_per_day(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in Inputs(spark, sf001).snapshots.groupBy("snapshot_date")
             .agg(F.countDistinct("imdb_id_ref")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_invalid_spec_skips_only_itself(spark):
    source = spark.createDataFrame([(1, "x")], "k long, title string")
    specs = [
        ViewSpec("Broken", "silver", "t", "k|title", "k", None),
        ViewSpec("Missing", "silver", "t", "k|nope", 'k|"Nope"', None),
        ViewSpec("Bad Filter", "silver", "t", "k", "k", "nope > 1"),
        ViewSpec("Good One", "silver", "t", " k | title ", ' k | " Title " ', "k > 0"),
    ]
    out = publish_views(specs, {"t": source})
    assert [o[2] for o in out] == ["skipped", "skipped", "skipped", "created"]
    assert out[3][1:] == ("Good_One", "created", ["k", "Title"])
    assert spark.table("Good_One").columns == ["k", "Title"]


def test_recurrence_rules_on_a_friday(spark):
    friday = dt.date(2025, 12, 26)
    items = spark.createDataFrame([
        (1, "weekly", 5, True), (2, "MONTHLY", 26, True), (3, None, None, True),
        (4, "WEEKLY", None, True), (5, "YEARLY", 1, True), (6, " DAILY", 0, True),
        (7, "DAILY", 0, None), (8, "MONTHLY", 31, True),
    ], "step_id int, job_frequency string, schedule_number int, is_active boolean")
    due = sorted(r[0] for r in items.where(due_on(friday)).collect())
    assert due == [1, 2, 3]
    counts = {r[0]: r[1] for r in due_counts_by_day(items, friday, dt.date(2025, 12, 31))
              .collect()}
    assert counts[friday] == 3
    assert counts[dt.date(2025, 12, 31)] == 2
    assert counts[dt.date(2025, 12, 27)] == 1


def test_labels_and_link_flag(spark):
    df = spark.createDataFrame([("Amélie: 2", "https://x"), ("", "HTTP://x"), ("!?", None)],
                               "t string, u string")
    got = df.select(safe_label("t"), ranked_label(F.lit(3), "t"), has_url("u")).collect()
    assert [tuple(r) for r in got] == [("Amélie 2", "3_Amlie 2", True), ("", "3_", False),
                                       ("", "3_", False)]


def test_calendar_rows_for_a_run_day(spark):
    cal = date_dimension(spark, dt.date(2025, 1, 1), dt.date(2027, 12, 26), dt.date(2025, 12, 26))
    assert cal.count() == 1090
    want = {
        20250101: (3, 1, False, -359, -11, 0),
        20251226: (5, 52, False, 0, 0, 0),
        20251228: (7, 52, True, 2, 0, 0),
        20251229: (1, 1, False, 3, 0, 0),
        20260101: (4, 1, False, 6, 1, 1),
        20270101: (5, 53, False, 371, 13, 2),
    }
    got = {r["sk_date"]: (r["day_of_week"], r["week_of_year"], r["is_weekend"], r["day_offset"],
                          r["month_offset"], r["year_offset"])
           for r in cal.where(F.col("sk_date").isin(list(want))).collect()}
    assert got == want
    names = one(cal.where(F.col("sk_date") == 20250901))
    assert (names["day_name"], names["month_name"], names["month_name_short"]) == (
        "Monday", "September", "Sep")


def test_utc_days_do_not_depend_on_the_session_time_zone(spark):
    from strata.functions.dates import utc_date, utc_midnight
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2026-03-02 03:00:00+00:00",)], "t string") \
            .select(F.col("t").cast("timestamp").alias("t"))
        r = df.select(utc_date("t").alias("d"),
                      (F.col("t") >= utc_midnight(dt.date(2026, 3, 2))).alias("after"),
                      (F.col("t") >= utc_midnight(dt.date(2026, 3, 3))).alias("next")).first()
        assert (r["d"], r["after"], r["next"]) == (dt.date(2026, 3, 2), True, False)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
