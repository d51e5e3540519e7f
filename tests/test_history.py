"""Type 2 history: hand-derived cases, the hash option, validation and replay laws."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators import scd2
from strata.plans import history
from strata.plans.inputs import Inputs, work_store
from strata.sources.schemas import HISTORY_COLUMNS

D1, D2 = dt.date(2025, 12, 1), dt.date(2025, 12, 2)


def rows(df, cols):
    """Rows as tuples, sorted with NULL after any value."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, v) for v in t))


def test_two_loads_and_a_same_day_change(spark):
    first = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, a string")
    h = scd2.initial_history(first, D1)
    h = scd2.merge(h, spark.createDataFrame([(1, "x"), (2, "y2"), (4, "w")], "k int, a string"),
                   ["k"], D2)
    h = scd2.merge(h, spark.createDataFrame([(2, "y3")], "k int, a string"), ["k"], D2)
    got = rows(h, ["k", "a", "valid_from_uda", "valid_to_uda", "is_current_uda"])
    assert got == [
        (1, "x", D1, None, True),
        (2, "y", D1, D1, False),
        (2, "y2", D2, D1, False),
        (2, "y3", D2, None, True),
        (3, "z", D1, None, True),
        (4, "w", D2, None, True),
    ]


@pytest.mark.parametrize("old,new,changed_by_columns,changed_by_hash", [
    (("ab", "c"), ("a", "bc"), True, False),
    ((None, "c"), ("", "c"), True, False),
    (("a", "c"), ("a", "c"), False, False),
    (("a", "c"), ("a", "d"), True, True),
])
def test_column_and_hash_change_tests(spark, old, new, changed_by_columns, changed_by_hash):
    schema = "k int, a string, b string"
    h = scd2.initial_history(spark.createDataFrame([(1, *old)], schema), D1)
    src = spark.createDataFrame([(1, *new)], schema)
    assert (scd2.changed_keys(h, src, ["k"]).count() == 1) is changed_by_columns
    assert (scd2.changed_keys(h, src, ["k"], compare="hash").count() == 1) is changed_by_hash


def test_new_source_column_is_rejected(spark):
    h = scd2.initial_history(spark.createDataFrame([(1, "x")], "k int, a string"), D1)
    src = spark.createDataFrame([(1, "x", "new")], "k int, a string, extra string")
    with pytest.raises(ValueError, match="unknown to the history"):
        scd2.merge(h, src, ["k"], D2)


def test_merge_day_before_history_is_rejected(spark):
    h = scd2.initial_history(spark.createDataFrame([(1, "x")], "k int, a string"), D2)
    with pytest.raises(ValueError, match="earlier than the stored history"):
        scd2.check_merge_date(h, D1)


def test_two_current_rows_are_both_closed(spark):
    h = spark.createDataFrame([(1, "a", D1, None, True), (1, "b", D1, None, True)],
                              "k int, a string, valid_from_uda date, valid_to_uda date, "
                              "is_current_uda boolean")
    out = scd2.merge(h, spark.createDataFrame([(1, "a")], "k int, a string"), ["k"], D2)
    assert rows(out, ["a", "valid_to_uda", "is_current_uda"]) == [
        ("a", D1, False), ("a", None, True), ("b", D1, False)]


def test_replaying_a_snapshot_changes_nothing(spark, sf001):
    inputs = Inputs(spark, sf001)
    d = inputs.snapshot_run_day()
    src = history.day_source(inputs, d)
    once = scd2.merge(inputs.history, src, ["uk_release_id"], d).checkpoint(eager=True)
    twice = scd2.merge(once, src, ["uk_release_id"], d)
    assert rows(once, HISTORY_COLUMNS) == rows(twice, HISTORY_COLUMNS)


def test_merged_history_keeps_type2_laws(spark, sf001):
    inputs = Inputs(spark, sf001)
    d = inputs.snapshot_run_day()
    merged = history.merge_day(inputs.history, history.day_source(inputs, d), d)
    # keys the day opened have exactly one current row, equal to the source row
    opened = merged.where(merged.valid_from_uda == d)
    per_key = opened.groupBy("uk_release_id").count()
    assert per_key.where("count > 1").count() == 0
    src = history.day_source(inputs, d)
    current = merged.where("is_current_uda").select(*src.columns)
    assert src.subtract(current).count() == 0


def test_backfill_resumes_after_a_stop(spark, sf0001):
    store = work_store(spark, "resume-test")
    days = sorted(r[0] for r in Inputs(spark, sf0001).snapshots
                  .select("snapshot_date").distinct().collect())
    stopped = history.history_backfill(spark, sf0001, store=store, stop_after=days[2])
    assert history.last_merged_day(store) == days[2]
    assert stopped.count() > 0
    resumed = history.history_backfill(spark, sf0001, store=store)
    fresh = history.history_backfill(spark, sf0001)
    assert rows(resumed, HISTORY_COLUMNS) == rows(fresh, HISTORY_COLUMNS)
    assert history.last_merged_day(store) == days[-1]


def test_change_volume_adds_up(spark, sf0001):
    vol = history.history_change_volume(spark, sf0001).collect()
    inputs = Inputs(spark, sf0001)
    for r in vol:
        n = history.day_source(inputs, r["snapshot_date"]).count()
        assert r["changed_keys"] + r["new_keys"] + r["unchanged_keys"] == n


def test_as_of_date_ignores_inverted_ranges(spark):
    h = spark.createDataFrame([(1, D2, D1, False), (1, D1, None, True)],
                              "k int, valid_from_uda date, valid_to_uda date, "
                              "is_current_uda boolean")
    assert scd2.as_of_date(h, D2).count() == 1
    assert scd2.as_of_date(h, D1).count() == 1


def test_integrity_report_counts_overlaps_without_pairs(spark):
    h = spark.createDataFrame([
        (1, D1, None, True), (1, D1, None, True), (1, D2, D1, False),
        (2, D1, D1, False), (2, D2, None, True),
        (3, D1, None, False),
    ], "uk_release_id int, valid_from_uda date, valid_to_uda date, is_current_uda boolean")
    got = {r["uk_release_id"]: (r["current_rows"], r["inverted_rows"], r["overlap_pairs"],
                                r["flag_mismatches"])
           for r in scd2.integrity_report(h, ["uk_release_id"]).collect()}
    assert got == {1: (2, 1, 1, 0), 3: (0, 0, 0, 1)}


@pytest.fixture(scope="module")
def day_by_day(spark, sf0001):
    """The history after one merge per snapshot day, and each merge's statistics."""
    store = work_store(spark, "day-by-day")
    stats = history.replay_history(spark, Inputs(spark, sf0001), store, with_stats=True)
    return rows(history.history_table(store).read(), HISTORY_COLUMNS), sorted(tuple(r) for r in stats)


def test_single_pass_rebuild_and_backfill_equal_merging_day_by_day(spark, sf0001, day_by_day):
    merged, _ = day_by_day
    assert rows(history.history_rebuild(spark, sf0001), HISTORY_COLUMNS) == merged
    assert rows(history.history_backfill(spark, sf0001), HISTORY_COLUMNS) == merged


def test_single_pass_change_volume_equals_day_by_day_statistics(spark, sf0001, day_by_day):
    _, stats = day_by_day
    assert sorted(tuple(r) for r in history.history_change_volume(spark, sf0001).collect()) == stats


def test_replay_of_made_up_days_with_dirty_history(spark):
    # made-up history: key 1 has two differing current rows, key 2 only closed rows
    schema = "k int, a string, valid_from_uda date, valid_to_uda date, is_current_uda boolean"
    initial = spark.createDataFrame([
        (1, "x", D1, None, True), (1, "y", D1, None, True), (2, "z", D1, D1, False),
        (3, "w", D1, None, True)], schema)
    days = [dt.date(2025, 12, 3), dt.date(2025, 12, 4), dt.date(2025, 12, 5)]
    sources = spark.createDataFrame([
        (days[0], 1, "x"), (days[0], 2, "z"), (days[1], 1, "x"), (days[1], 3, "w"),
        (days[2], 1, "q"), (days[2], 2, "z"), (days[2], 4, None)], "d date, k int, a string")
    rebuilt, stats = scd2.replay(initial, sources, ["k"], "d")
    versions, _ = scd2.replay_versions(initial, sources, ["k"], "d")
    cols = ["k", "a", "valid_from_uda", "valid_to_uda", "is_current_uda"]
    looped = initial
    for day in days:
        src = sources.where(sources.d == day).drop("d")
        looped = scd2.merge(looped, src, ["k"], day).checkpoint(eager=True)
        assert rows(scd2.history_on(versions, day), cols) == rows(looped, cols)
    assert rows(rebuilt, cols) == rows(looped, cols)
    got = {r["d"]: tuple(r)[1:] for r in stats.collect()}
    assert got[days[0]] == (1, 1, 0, 1, 3)
    assert got[days[1]] == (0, 0, 2, 1, 3)
    assert got[days[2]] == (1, 1, 1, 1, 4)
