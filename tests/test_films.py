"""Histories and events of films against rows worked out by hand, and against plain day-by-day loops over the stored tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import day_by_day
from small_tables import as_text, write_pages, write_snapshots
from strata.plans import films, ingest
from strata.plans.inputs import Inputs
from tables import data_root

SNAPSHOTS = [
    ("2026-01-01", "f1", "2026-02-01", "One", "Ann, Bob"), ("2026-01-01", "f2", "2026-01-02", "Two", None),
    ("2026-01-02", "f1", "2026-03-01", "One", "Bob, Ann , Ann"), ("2026-01-02", "f2", "2026-01-02", "Two", None),
    ("2026-01-03", "f3", "2026-05-01", "Three", None), ("2026-01-03", None, "2026-05-01", "No film", "Zoe"),
    ("2026-01-04", "f1", "2026-03-01", "One", "Bob, Cid"), ("2026-01-04", "f3", "2026-01-01", "Three", None)]


def test_a_moved_date_is_a_new_version_of_the_film(spark, tmp_path):
    write_snapshots(spark, tmp_path, SNAPSHOTS)
    got = films.film_keyed_history(spark, str(tmp_path)).select("imdb_id_ref", "release_date", "cast_members", "valid_from_uda", "valid_to_uda", "is_current_uda")
    assert as_text(got) == [
        ("f1", "2026-02-01", "Ann, Bob", "2026-01-01", "2026-01-01", "False"), ("f1", "2026-03-01", "Bob, Ann , Ann", "2026-01-02", "2026-01-03", "False"),
        ("f1", "2026-03-01", "Bob, Cid", "2026-01-04", "None", "True"), ("f2", "2026-01-02", "None", "2026-01-01", "None", "True"),
        ("f3", "2026-01-01", "None", "2026-01-04", "None", "True"), ("f3", "2026-05-01", "None", "2026-01-03", "2026-01-03", "False")]
    assert as_text(films.casting_news(spark, str(tmp_path))) == [
        ("f1", "2026-01-04", "Ann", "left"), ("f1", "2026-01-04", "Cid", "joined")]


def test_a_film_s_life_on_the_calendar(spark, tmp_path):
    write_snapshots(spark, tmp_path, SNAPSHOTS)
    assert as_text(films.film_calendar_events(spark, str(tmp_path)).select("event_date", "imdb_id_ref", "event", "previous_date", "release_date")) == [
        ("2026-01-02", "f1", "moved", "2026-02-01", "2026-03-01"), ("2026-01-03", "f1", "dropped", "2026-03-01", "None"),
        ("2026-01-03", "f2", "released", "2026-01-02", "None"), ("2026-01-03", "f3", "announced", "None", "2026-05-01"),
        ("2026-01-04", "f1", "returned", "None", "2026-03-01"), ("2026-01-04", "f3", "dropped", "2026-05-01", "None")]


PAGES = [(1, "GB", "2026-01-01T10:00:00", [("a", "2026-01-01"), ("a", "2026-01-05"), ("b", "2025-12-31")]),
         (2, "GB", "2026-01-01T11:00:00", [("c", "2026-02-02")]), (2, "GB", "2026-01-01T11:00:00", [("c", "2026-02-02")]),
         (3, "US", "2026-01-03T23:59:59", [("a", "2026-01-04"), ("a", "2026-01-02"), ("", "2026-03-03"), ("c", "never")]), (4, "FR", "2026-01-03T12:00:00", "{")]


def test_history_from_pages_applies_each_day_s_date_rule(spark, tmp_path):
    write_pages(spark, tmp_path, PAGES)
    got = ingest.history_from_page_archive(spark, str(tmp_path)).select("uk_release_id", "valid_from_uda", "is_current_uda")
    assert as_text(got) == [("a_2026-01-01", "2026-01-01", "True"), ("a_2026-01-04", "2026-01-03", "True"), ("a_2026-01-05", "2026-01-01", "True"),
                            ("c_2026-02-02", "2026-01-01", "True")]


def test_gaps_between_regions(spark, tmp_path):
    write_pages(spark, tmp_path, PAGES)
    assert as_text(ingest.regional_release_gaps(spark, str(tmp_path))) == [
        ("a", "GB", "2026-01-01", "0", "2"), ("a", "US", "2026-01-02", "1", "2"), ("b", "GB", "2025-12-31", "0", "1"), ("c", "GB", "2026-02-02", "0", "1")]


def test_listings_against_what_was_known(spark, tmp_path):
    write_snapshots(spark, tmp_path, SNAPSHOTS)
    write_pages(spark, tmp_path, [(1, "GB", "2026-01-02T00:00:00", [("f1", "2026-03-01"), ("f1", "2026-02-01"), ("f1", "2026-07-07"), ("f3", "2026-05-01")])])
    assert [r[-2:] for r in as_text(films.page_listing_accuracy(spark, str(tmp_path)))] == [
        ("2026-03-01", "current"), ("2026-03-01", "outdated"), ("2026-03-01", "different"), ("None", "unknown")]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stored_tables_day_by_day(spark, tables):
    folder = os.path.join(data_root(), tables)
    snapshots = [r.asDict() for r in Inputs(spark, folder).snapshots.collect()]
    days = sorted({r["snapshot_date"] for r in snapshots})
    content = ["movie_title", "release_date", "uk_release_id", "poster_url", "genres", "cast_members"]
    history, events, dates, seen = [], [], {}, set()
    for i, day in enumerate(days):
        rows = [r for r in snapshots if r["snapshot_date"] == day and r["imdb_id_ref"] is not None]
        day_by_day.merge(history, day_by_day.latest_per_key(rows, "imdb_id_ref", content), "imdb_id_ref", content, day)
        before, dates = dates, {}
        for r in rows:
            if r["release_date"] >= day:
                dates[r["imdb_id_ref"]] = min(r["release_date"], dates.get(r["imdb_id_ref"], r["release_date"]))
        for film in (before.keys() | dates.keys()) if i else ():
            old, new = before.get(film), dates.get(film)
            event = ("released" if old < day else "dropped" if new is None else "moved" if old != new else None) if old else \
                "returned" if film in seen else "announced"
            if event:
                events.append((day, film, event, old, new))
        seen |= dates.keys()
    got = films.film_keyed_history(spark, folder).collect()
    assert sorted(map(str, (r.asDict() for r in got))) == sorted(str({c: h[c] for c in r_columns(got)}) for h in history)
    assert sorted(map(str, map(tuple, films.film_calendar_events(spark, folder).select(
        "event_date", "imdb_id_ref", "event", "previous_date", "release_date").collect()))) == sorted(map(str, events))


def r_columns(rows):
    return rows[0].asDict().keys()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_page_archive_day_by_day(spark, tables):
    folder = os.path.join(data_root(), tables)
    listed = [r.asDict() for r in ingest.dated_listings(spark, folder).collect() if r.movie_title]
    history, content = [], day_by_day.CONTENT
    for r in listed:
        r.update(day=r["fetched_at"].astimezone(dt.timezone.utc).date(), uk_release_id=f"{r['entry_id']}_{r['release_date']}", imdb_id_ref=r["entry_id"])
    for day in sorted({r["day"] for r in listed}):
        latest = {}
        for r in sorted((r for r in listed if r["day"] == day and r["release_date"] >= day),
                        key=lambda r: (r["fetched_at"], r["page_id"], r["group_index"], r["entry_index"])):
            latest[r["uk_release_id"]] = r
        day_by_day.merge(history, latest, "uk_release_id", content, day)
    got = ingest.history_from_page_archive(spark, folder).collect()
    assert sorted(map(str, (r.asDict() for r in got))) == sorted(str({c: h[c] for c in r_columns(got)}) for h in history)
