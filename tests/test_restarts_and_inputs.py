"""Stops at the wrong moment, and inputs that the stored tables don't hold (all made up here)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.payload import parse_payload
from strata.operators.keys import assign_keys
from strata.operators.views import ViewSpec, apply_spec
from strata.plans import dimensions, history, ingest, quality, refresh
from strata.plans.inputs import Inputs, work_store
from strata.session import fresh_work_dir
from strata.sources import schemas
from strata.sources.history_table import HistoryTable
from strata.sources.tables import TableStore
from strata.streaming import jobs
from strata.streaming.sinks import read_batches, write_batch_once


def test_backfill_stopped_half_way_through_a_write(spark, sf0001, monkeypatch):
    days = sorted(r[0] for r in Inputs(spark, sf0001).snapshots.select("snapshot_date").distinct().collect())[:4]
    stopped, whole = (TableStore(spark, fresh_work_dir(spark, "restart")) for _ in range(2))
    add = HistoryTable.add

    def stop_on_third_day(self, rows, day):
        if day == days[2]:
            rows.limit(3).write.parquet(f"{self.folder}/.spark-staging-1/merged_on={day}")  # where an unfinished write leaves its files
            raise KeyboardInterrupt
        add(self, rows, day)

    monkeypatch.setattr(HistoryTable, "add", stop_on_third_day)
    with pytest.raises(KeyboardInterrupt):
        history.history_backfill(spark, sf0001, stopped)
    monkeypatch.undo()
    assert history.last_merged_day(stopped) == days[1]
    again = history.history_backfill(spark, sf0001, stopped, stop_after=days[3])
    want = history.history_backfill(spark, sf0001, whole, stop_after=days[3])
    assert again.exceptAll(want).isEmpty() and want.exceptAll(again).isEmpty()


def test_half_written_batch_is_written_again(spark):
    folder, rows = fresh_work_dir(spark, "batches"), spark.range(5)
    rows.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{folder}/batch_0000000000")
    assert write_batch_once(rows, folder, 0) and not write_batch_once(rows, folder, 0)
    assert read_batches(spark, folder, rows.schema).count() == 5


@pytest.mark.parametrize(("payload", "valid"), [
    ('{"a": 1}', True), (' [1, 2]\n', True), ("1", True), ('"#end"', True), ('{"a": 1} trailing', False), ('{"a": 1}{"a": 2}', False),
    ("1 2", False), ("1, 2", False), ('1,"#end"', False), ("", False), ('{"a": ', False), ('{"a": 1, "a": 2}', True)])
def test_payload_is_exactly_one_json_value(spark, payload, valid):
    row = spark.createDataFrame([(payload,)], "p string").select(parse_payload("p").isNotNull()).first()
    assert row[0] == valid


def test_gate_reports_its_own_checks_on_a_used_store(spark, sf0001):
    store = TableStore(spark, fresh_work_dir(spark, "gate"))
    for _ in range(2):
        assert quality.snapshot_quality_gate(spark, sf0001, store=store).count() == 2


def test_landing_load_before_any_snapshot(spark, sf0001):
    store = TableStore(spark, fresh_work_dir(spark, "landing"))
    loaded = history.landing_snapshot_load(spark, sf0001, store=store).count()
    early = Inputs(spark, sf0001).snapshots.agg(F.date_sub(F.min("snapshot_date"), 1)).first()[0]
    assert history.landing_snapshot_load(spark, sf0001, early, store).count() == 0
    assert store.read(history.LANDING_LAYER, history.LANDING_TABLE).count() == loaded > 0


def test_view_sources_may_be_any_expression(spark):
    spec = ViewSpec(**{name: None for name in ViewSpec.__dataclass_fields__} | {
        "target_view_name": "v", "source_table": "t", "source_columns": "Title|current_date", "target_columns": '"A"|"B"'})
    assert apply_spec(spec, spark.createDataFrame([("x",)], "title string")).columns == ["A", "B"]


def test_repeated_new_business_key_gets_one_key(spark):
    incoming = spark.createDataFrame([("b",), ("b",), ("a",)], "name string")
    got = assign_keys(incoming, None, "name", "k", [F.col("name")])
    assert sorted((r.name, r.k) for r in got.collect()) == [("a", 1), ("b", 2)]


def test_merge_writes_closed_versions_once(spark):
    def source(title):
        rows = [("a", title), ("b", "same")]
        return spark.createDataFrame(rows, "uk_release_id string, movie_title string").selectExpr(
            "uk_release_id", "movie_title", "DATE'2026-05-01' release_date", "'f' imdb_id_ref", "'' poster_url",
            "'' genres", "'' cast_members")

    store, days = work_store(spark, "merges"), [dt.date(2026, 1, d) for d in (1, 2, 3)]
    empty = spark.createDataFrame([], schemas.RELEASE_HISTORY)
    for day, title in zip(days, ("one", "two", "three"), strict=True):
        whole = history.merge_into_store(store, empty, source(title), day)
    assert {(r.movie_title, r.valid_from_uda, r.valid_to_uda, r.is_current_uda) for r in whole.collect()} == {
        ("one", days[0], days[0], False), ("two", days[1], days[1], False), ("three", days[2], None, True),
        ("same", days[0], None, True)}
    last = spark.read.parquet(f"{history.history_table(store).folder}/merged_on=2026-01-03")
    assert sorted(r.movie_title for r in last.collect()) == ["same", "three", "two"]
    merged = sorted(map(str, whole.collect()))
    again = history.merge_into_store(store, empty, source("three"), days[2])
    assert sorted(map(str, again.collect())) == merged


def test_second_day_builds_on_the_first(spark, sf0001):
    inputs, store = Inputs(spark, sf0001), work_store(spark, "two-days")
    day = inputs.pages_run_day()
    refresh.daily_warehouse_refresh(spark, sf0001, day, store)
    films, actors = (store.read("silver", t).collect() for t in ("film_release_dim", "actor_dim"))
    before, landing = history.stored_history(store, inputs.history).count(), store.read("landing", "uk_releases").count()
    # Far in the future nothing is upcoming: the landing table, the history and all keys stay.
    refresh.daily_warehouse_refresh(spark, sf0001, day + dt.timedelta(days=4000), store)
    assert history.last_merged_day(store) == day + dt.timedelta(days=4000)
    assert history.stored_history(store, inputs.history).count() == before
    assert store.read("landing", "uk_releases").count() == landing
    assert set(store.read("silver", "film_release_dim").collect()) == set(films)
    assert set(store.read("silver", "actor_dim").collect()) == set(actors)
    rebuilt = dimensions.film_dimension_build(spark, sf0001, store)
    assert set(rebuilt.collect()) == set(films)


def test_rows_after_their_day_was_merged_are_kept_apart(spark, sf0001):
    inputs, work = Inputs(spark, sf0001), fresh_work_dir(spark, "late")
    arrived = f"{work}/arrived"

    def run():
        stream = spark.readStream.schema(schemas.RELEASE_SNAPSHOTS).option("recursiveFileLookup", True).parquet(arrived)
        return jobs.stream_snapshot_history(spark, stream, inputs.history, work, input_complete=True)

    inputs.snapshots.write.parquet(f"{arrived}/0")
    before = run().count()
    assert jobs.late_snapshot_rows(spark, work).isEmpty()
    inputs.snapshots.limit(3).write.parquet(f"{arrived}/1")
    assert run().count() == before and jobs.late_snapshot_rows(spark, work).count() == 3


def test_rule_merges_by_its_own_key(spark, sf0001, tmp_path):
    for table in ("release_snapshots", "release_history"):
        Inputs(spark, sf0001).table(table).write.parquet(f"{tmp_path}/{table}.parquet")
    rules = Inputs(spark, sf0001).merge_rules
    target = "target_schema = 'bronze' and target_table = 'release_history' and merge_pattern = 'SCD2'"
    rule = rules.where(target).limit(1).withColumn("merge_key", F.lit("imdb_id_ref"))
    rule.select(rules.columns).write.parquet(f"{tmp_path}/merge_rules.parquet")
    inputs = Inputs(spark, str(tmp_path))
    day, current = inputs.snapshot_run_day(), inputs.history.where("is_current_uda")
    new = history.day_source(inputs, day, ["imdb_id_ref"])
    assert new.where("imdb_id_ref is null").isEmpty()
    same = [new[c].eqNullSafe(current[c]) for c in schemas.LANDING_COLUMNS if c != "imdb_id_ref"]
    differs = ~same[0]
    for s in same[1:]:
        differs = differs | ~s
    changed = new.join(current, (new.imdb_id_ref == current.imdb_id_ref) & differs, "left_semi").count()
    unknown = new.join(current, "imdb_id_ref", "left_anti").count()
    got = history.bronze_rules_run(spark, str(tmp_path)).first()
    assert (got.status, got.rows_after) == ("merged", inputs.history.count() + changed + unknown)


def test_rules_take_any_source_and_continue_their_target(spark, tmp_path):
    """A source table made up here, with columns of its own and no load time."""
    rule = ("landing", "prices", "bronze", "price_history", "sku", "SCD2")
    missing = ("landing", "stock", "bronze", "stock_history", "sku", "SCD2")
    lacking = ("landing", "prices", "bronze", "other_history", "ean", "SCD2")
    spark.createDataFrame([rule, missing, lacking], schemas.MERGE_RULES).write.parquet(f"{tmp_path}/merge_rules.parquet")
    store, prices = work_store(spark, "rules"), f"{tmp_path}/prices.parquet"
    seen = []
    for day, rows in ((1, [("a", 1), ("a", 2), ("b", 5), (None, 9)]), (2, [("a", 3), ("c", 7)])):
        spark.createDataFrame(rows, "sku string, price int").write.mode("overwrite").parquet(prices)
        outcomes = history.bronze_rules_run(spark, str(tmp_path), dt.date(2026, 1, day), store)
        seen.append({r.target_table: (r.status, r.rows_after) for r in outcomes.collect()})
    skipped = {"stock_history": ("skipped", None), "other_history": ("skipped", None)}
    assert seen == [{"price_history": ("initialised", 2), **skipped}, {"price_history": ("merged", 4), **skipped}]


def test_pages_are_parsed_once_and_sorted_into_entries_or_quarantine(spark, tmp_path):
    """Pages made up here: one good, in two copies, and one for each reason to set a page aside."""
    def page(number, payload):
        html = payload and f'<script id="__NEXT_DATA__" type="application/json">{payload}</script>'
        return number, f"u{number}", 200, dt.datetime(2026, 1, 1), html

    entry = '{"props":{"pageProps":{"groups":[{"entries":[%s]}]}}}'
    pages = [page(1, entry % '{"id":"f1"}'), page(1, entry % '{"id":"f1"}'), page(2, None), page(4, "{"), page(5, entry % ""),
             (3, "u3", 200, dt.datetime(2026, 1, 1), "<html></html>")]
    spark.createDataFrame(pages, "page_id long, url string, http_status int, fetched_at timestamp, html string").write.parquet(
        f"{tmp_path}/release_pages.parquet")
    got = {r.page_id: r.reason for r in ingest.page_quarantine(spark, str(tmp_path)).collect()}
    assert got == {2: "no_html", 3: "no_payload", 4: "bad_json", 5: "no_entries"}
    entries = ingest.release_entries_flatten(spark, str(tmp_path))
    assert entries.count() == 1
