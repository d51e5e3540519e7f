"""Lasting views, view names of any kind, repeated JSON keys, and the audit of whole tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from small_tables import write_pages
from strata.functions.payload import parse_payload
from strata.operators import quality
from strata.operators.views import ViewSpec, publish_views, store_views, stored_views
from strata.plans import ingest
from strata.plans.inputs import work_store
from strata.plans.quality import warehouse_quality_audit
from strata.plans.publish import gold_views_publish, stored_views_publish


def spec(name, columns='id|upper(name)', shown='"Id"|"Name"', condition=None):
    return ViewSpec(name, "silver", "people", columns, shown, condition)


def test_any_view_name_is_published(spark):
    people = spark.createDataFrame([(1, "a")], "id int, name string")
    names = ["Films-2026", "tick`s", "of.all", "last one"]
    outcomes = publish_views([spec(n) for n in names] + [spec("broken", "age", '"Age"')], {"people": people})
    assert [o[2] for o in outcomes] == ["created"] * 4 + ["skipped"]
    assert [tuple(r) for r in spark.table("`Films-2026`").collect()] == [(1, "A")]


def test_stored_views_show_what_the_table_holds_when_read(spark):
    store = work_store(spark, "views")
    store.replace(spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"), "silver", "people")
    store_views([spec("old")], store, {"people": "silver"})
    store_views([spec("All-people"), spec("Bs only", condition="name = 'b'"), spec("broken", "age", '"Age"')], store, {"people": "silver"})

    def seen():
        return {name: sorted(map(tuple, view.collect())) for name, (_, view) in stored_views(spark.newSession(), store.root).items()}

    assert seen() == {"All-people": [(1, "A"), (2, "B")], "Bs_only": [(2, "B")]}
    store.replace(spark.createDataFrame([(7, "b")], "id int, name string"), "silver", "people")
    assert seen() == {"All-people": [(7, "B")], "Bs_only": [(7, "B")]}


def test_every_valid_spec_becomes_a_stored_view(spark, sf0001):
    valid = {r.target_view_name: (r.view_name, r.column_names) for r in gold_views_publish(spark, sf0001).where("status = 'created'").collect()}
    found = stored_views_publish(spark, sf0001).collect()
    assert {r.target_view_name: (r.view_name, r.column_names) for r in found} == valid and all(r.row_count > 0 for r in found)


def test_repeated_json_keys_are_valid_in_any_session(spark, tmp_path):
    write_pages(spark, tmp_path, [(1, "GB", "2026-01-01T10:00:00", '{"a": 1, "a": 2}')])
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    row = ingest.page_payload_extract(plain, str(tmp_path)).first()
    assert (row.payload, row.has_valid_json) == ('{"a": 1, "a": 2}', True)
    assert plain.range(1).select(parse_payload(F.lit('{"a": 1, "a": 2}')).isNotNull()).first()[0]


def test_one_scan_gives_all_duplicate_checks(spark):
    """Worked out by hand: one row is there twice, ids 1 and NULL stand on two rows more than they should."""
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "a")], "id int, name string")
    checks = quality.duplicate_audit(rows, [["id"], ["name"], ["id", "name"]], "job", "Silver", "t")
    assert [(r.check_name, r.check_status, r.actual_1, r.log_message) for r in quality.log_rows(checks).collect()] == [
        ("Duplicate Row Check", "FAIL", 1, "Found 1 duplicate rows"), ("Duplicate Key Check", "FAIL", 3, "Found 3 duplicate keys on ['id']"),
        ("Duplicate Key Check", "FAIL", 2, "Found 2 duplicate keys on ['name']"), ("Duplicate Key Check", "FAIL", 1, "Found 1 duplicate keys on ['id', 'name']")]
    empty = quality.log_rows(quality.duplicate_audit(rows.limit(0), [["id"]], "job", "Silver", "t")).collect()
    assert [(r.check_status, r.actual_1) for r in empty] == [("PASS", 0)] * 2


def test_audit_groups_portions_not_whole_file_blocks(spark, sf0001, monkeypatch):
    """The first grouping stands on rows that were dealt out, so its memory doesn't grow with the files."""
    rows, plans = spark.read.parquet(os.path.join(sf0001, "release_snapshots.parquet")), []
    checkpoint = type(rows).checkpoint

    def noted(self, eager=True):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, eager)

    monkeypatch.setattr(type(rows), "checkpoint", noted)
    quality.duplicate_audit(rows, [["snapshot_date", "uk_release_id"]], "job", "Landing", "release_snapshots")
    assert len(plans) == 1 and plans[0].rindex("Exchange") > plans[0].rindex("HashAggregate")


def test_audit_logs_every_check_and_goes_on(spark, sf0001):
    store = work_store(spark, "audit")
    rows = warehouse_quality_audit(spark, sf0001, store).collect()
    snapshots = spark.read.parquet(os.path.join(sf0001, "release_snapshots.parquet"))
    surplus = {r.log_message.partition(" on ")[2] or r.check_name: r.actual_1 for r in rows if r.target_table_name == "release_snapshots"}
    assert len(rows) == 12 and store.read("main", "quality_log").count() == 12
    assert surplus == {"Duplicate Row Check": snapshots.count() - snapshots.distinct().count(),
                       "['snapshot_date', 'uk_release_id']": snapshots.count() - snapshots.select("snapshot_date", "uk_release_id").distinct().count()}
