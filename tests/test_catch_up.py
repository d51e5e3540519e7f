"""Many days in one pass against the same days one at a time, and restarts between them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import day_by_day
from strata.operators import quality
from strata.operators.keys import keys_over_loads
from strata.operators.latest import first_per_key
from strata.operators.spans import first_on_each_day, joined_up, on_day, repeats_by_day
from strata.plans import catch_up
from strata.plans.inputs import Inputs, work_store
from strata.sources.schemas import RELEASE_HISTORY
from tables import data_root


def listed(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_catch_up_equals_day_by_day(spark, tables):
    folder = os.path.join(data_root(), tables)
    inputs = Inputs(spark, folder)
    want = day_by_day.catch_up(listed(inputs.snapshots), listed(inputs.history), {r.imdb_id_ref: r.sk_film_release for r in inputs.film_dim.collect()},
                               {r.actor_name: r.sk_actor for r in inputs.actor_keys.collect()})
    assert sorted(map(tuple, catch_up.warehouse_catch_up(spark, folder).collect())) == want


def test_stopped_catch_up_goes_on_without_mixing_days(spark, sf0001, monkeypatch):
    days = sorted(r[0] for r in Inputs(spark, sf0001).snapshots.select("snapshot_date").distinct().collect())
    store, write = work_store(spark, "stopped"), catch_up.DayTables.write
    catch_up.warehouse_catch_up(spark, sf0001, store, days[20])

    def stop_at_the_bridge(self, rows, name):
        if name == catch_up.BRIDGE:
            raise KeyboardInterrupt
        write(self, rows, name)

    monkeypatch.setattr(catch_up.DayTables, "write", stop_at_the_bridge)
    with pytest.raises(KeyboardInterrupt):
        catch_up.warehouse_catch_up(spark, sf0001, store)
    monkeypatch.undo()
    assert catch_up.DayTables(store).last_finished() == days[20]
    again = sorted(map(tuple, catch_up.warehouse_catch_up(spark, sf0001, store).collect()))
    assert again == sorted(map(tuple, catch_up.warehouse_catch_up(spark, sf0001).collect()))
    assert store.read("main", "quality_log").where("check_status != 'PASS'").isEmpty()


def test_failed_check_stops_before_any_table_is_written(spark, sf0001, monkeypatch):
    store, attach = work_store(spark, "failing"), catch_up.keys_over_loads
    monkeypatch.setattr(catch_up, "keys_over_loads", lambda *a: attach(*a).withColumn(a[3], F.lit(1).cast("long")))
    with pytest.raises(quality.QualityCheckFailed):
        catch_up.warehouse_catch_up(spark, sf0001, store)
    assert catch_up.DayTables(store).last_finished() is None
    assert not store.read("main", "quality_log").where("check_status = 'FAIL'").isEmpty()


def test_keys_that_leave_and_return(spark):
    """Worked out by hand: b leaves with the largest key, so c gets it; b returns to a new one."""
    loads = {1: "ab", 2: "ac", 3: "abd", 4: "d", 5: "", 6: "a"}
    rows = spark.createDataFrame([(load, name) for load, names in loads.items() for name in names], "load int, name string")
    known = spark.createDataFrame([("a", 4), ("z", 7)], "name string, k long")
    got = keys_over_loads(rows, known, "name", "k", "load", list(loads), [F.col("name")]).collect()
    assert {(r.load, r.name): r.k for r in got} == {
        (1, "a"): 4, (1, "b"): 8, (2, "a"): 4, (2, "c"): 9, (3, "a"): 4, (3, "b"): 10, (3, "d"): 11, (4, "d"): 11, (6, "a"): 1}


def test_unchanged_rows_are_stored_once_and_every_day_can_be_read(spark, tmp_path):
    """Worked out by hand, over made-up films: f1 never changes, f2 has a new cast from the third of six days."""
    days = [dt.date(2026, 1, d) for d in range(1, 7)]
    rows = [(d, "f1_x", "f1", "Al") for d in days] + [(d, "f2_x", "f2", "Bo" if d < days[2] else "Cy") for d in days]
    spark.createDataFrame(rows, "d date, k string, f string, c string").selectExpr(
        "d snapshot_date", "k uk_release_id", "'t' movie_title", "date'2026-05-01' release_date", "f imdb_id_ref", "'' poster_url", "'' genres",
        "c cast_members", "timestamp(d) loaded_at").write.parquet(f"{tmp_path}/release_snapshots.parquet")
    spark.createDataFrame([], RELEASE_HISTORY).write.parquet(f"{tmp_path}/release_history.parquet")
    spark.createDataFrame([], "imdb_id_ref string, movie_title string, poster_url string, genres string, cast_members string, sk_film_release long"
                          ).write.parquet(f"{tmp_path}/film_dim_prior.parquet")
    spark.createDataFrame([], "actor_name string, sk_actor long").write.parquet(f"{tmp_path}/actor_keys.parquet")
    store = work_store(spark, "spans")
    catch_up.catch_up(Inputs(spark, str(tmp_path)), store)
    tables = catch_up.DayTables(store)
    assert {name: spark.read.parquet(store.table_dir("silver", name)).count() for name in (catch_up.FILMS, catch_up.ACTORS, catch_up.BRIDGE)} == {
        catch_up.FILMS: 3, catch_up.ACTORS: 3, catch_up.BRIDGE: 3}
    for day in (days[1], days[2], days[5]):
        new = day >= days[2]
        assert sorted(map(tuple, tables.read(catch_up.ACTORS, day).collect())) == [("Al", 1), ("Cy", 3) if new else ("Bo", 2)]
        assert sorted((r.imdb_id_ref, r.cast_members) for r in tables.read(catch_up.FILMS, day).collect()) == [("f1", "Al"), ("f2", "Cy" if new else "Bo")]
        versions = sorted((r.imdb_id_ref, r.cast_members, r.valid_from_uda, r.valid_to_uda, r.is_current_uda) for r in tables.history(day).collect())
        assert versions == [("f1", "Al", days[0], None, True), *(
            [("f2", "Bo", days[0], days[1], False), ("f2", "Cy", days[2], None, True)] if new else [("f2", "Bo", days[0], None, True)])]
    assert store.read("main", "quality_log").count() == 6 * len(days)


def test_spans_equal_the_same_rows_day_by_day(spark):
    days = [dt.date(2026, 1, d) for d in range(1, 8)]
    spans = [("a", 1, 1, 4), ("a", 3, 2, 3), ("a", 2, 3, 6), ("a", 2, 3, 6), ("b", 1, 1, 2), ("b", 5, 4, 8), (None, 1, 2, 8), (None, 2, 2, 3)]
    rows = spark.createDataFrame(spans, "k string, v int, a int, b int").selectExpr(
        "k", "v", "date_add(date'2025-12-31', a) held_from", "date_add(date'2025-12-31', b) held_until")
    first, joined = first_on_each_day(rows, ["k"], [F.col("v").desc()]).cache(), joined_up(rows, ["k"]).cache()
    repeats = {r.day: r.repeats for r in repeats_by_day(rows, ["k"], days, "day").collect()}
    for day in days:
        there = on_day(rows, day)
        assert sorted(map(repr, on_day(first, day).collect())) == sorted(map(repr, first_per_key(there, ["k"], [F.col("v").desc()]).collect()))
        assert sorted(map(repr, on_day(joined, day).collect())) == sorted(map(repr, there.select("k").distinct().collect()))
        assert repeats[day] == there.count() - there.select("k").distinct().count()
    assert joined.count() == 4


def test_retired_actors_keep_their_keys(spark, tmp_path):
    """Worked out by hand, over made-up names: Bo is known, Cy and Al are new on the second day, Di on the third."""
    casts = [("2026-01-01", "f1", "Bo"), ("2026-01-02", "f1", "Cy, Al,  Bo "), ("2026-01-03", "f2", "Di"), ("2026-01-03", None, "Ed"), ("2026-01-03", "f3", None)]
    rows = spark.createDataFrame([(d, f"{f}_x", f, c) for d, f, c in casts], "d string, k string, f string, c string")
    rows.selectExpr("date(d) snapshot_date", "k uk_release_id", "'t' movie_title", "date'2026-05-01' release_date", "f imdb_id_ref", "'' poster_url",
                    "'' genres", "c cast_members", "timestamp(d) loaded_at").write.parquet(f"{tmp_path}/release_snapshots.parquet")
    spark.createDataFrame([("Bo", 3), ("Zed", 5)], "actor_name string, sk_actor long").write.parquet(f"{tmp_path}/actor_keys.parquet")
    got = {r[0]: (r[1], str(r[2]), str(r[3]), *r[4:]) for r in catch_up.actor_keys_retained_history(spark, str(tmp_path)).collect()}
    assert got == {"Bo": (3, "2026-01-01", "2026-01-02", 2, False), "Zed": (5, "None", "None", 0, False),
                   "Al": (6, "2026-01-02", "2026-01-02", 1, False), "Cy": (7, "2026-01-02", "2026-01-02", 1, False),
                   "Di": (8, "2026-01-03", "2026-01-03", 1, True)}
