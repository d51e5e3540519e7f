"""Mending histories, incidents, clashes and the release slate against rows worked out by hand; all films and log rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from small_tables import DAY, as_text
from strata.operators import scd2
from strata.plans import history, quality, reports
from strata.sources import schemas
from tables import data_root


def write_history(spark, folder, rows):
    """``rows`` of (film, release date, title, genres, first day, last day or None)."""
    full = [(f"{film}_{release}", title, DAY(release), film, None, genres, None, DAY(first), last and DAY(last), last is None)
            for film, release, title, genres, first, last in rows]
    spark.createDataFrame(full, schemas.RELEASE_HISTORY).write.parquet(f"{folder}/release_history.parquet")


def repaired(spark, folder):
    return as_text(history.history_repair(spark, str(folder)).select("imdb_id_ref", "movie_title", "valid_from_uda", "valid_to_uda", "is_current_uda"))


def test_a_broken_history_is_mended(spark, tmp_path):
    write_history(spark, tmp_path, [
        ("a", "2026-09-01", "Long", None, "2026-01-01", None), ("a", "2026-09-01", "Short", None, "2026-01-05", "2026-01-06"),
        ("b", "2026-09-01", "One", None, "2026-01-01", "2026-01-03"), ("b", "2026-09-01", "One", None, "2026-01-04", None),
        ("c", "2026-09-01", "Gap", None, "2026-01-01", "2026-01-03"), ("c", "2026-09-01", "Gap", None, "2026-01-06", "2026-01-07"),
        ("d", "2026-09-01", "Inverted", None, "2026-01-05", "2026-01-04"), ("d", "2026-09-01", "Twin", None, "2026-01-05", None),
        ("d", "2026-09-01", "Twig", None, "2026-01-05", None), ("d", "2026-09-01", "Zed", None, "2026-01-05", "2026-01-05")])
    assert repaired(spark, tmp_path) == [
        ("a", "Long", "2026-01-01", "2026-01-04", "False"), ("a", "Long", "2026-01-07", "None", "True"),
        ("a", "Short", "2026-01-05", "2026-01-06", "False"), ("b", "One", "2026-01-01", "None", "True"),
        ("c", "Gap", "2026-01-01", "2026-01-03", "False"), ("c", "Gap", "2026-01-06", "2026-01-07", "False"),
        ("d", "Twin", "2026-01-06", "None", "True"), ("d", "Zed", "2026-01-05", "2026-01-05", "False")]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_a_mended_history_keeps_the_rules_and_stays_as_it_is(spark, tables):
    mended = history.history_repair(spark, os.path.join(data_root(), tables))
    assert scd2.integrity_report(mended, [history.MERGE_KEY]).isEmpty()
    again = scd2.repaired(mended, [history.MERGE_KEY])
    assert again.exceptAll(mended).isEmpty() and mended.exceptAll(again).isEmpty()


def test_incidents_of_a_check(spark, tmp_path):
    log = [("t", "c", "01T10", "PASS"), ("t", "c", "01T12", " fail "), ("t", "c", "01T12", "PASS"), ("t", "c", "01T13", None),
           ("t", "c", "02T09", "Error"), ("t", "c", "02T09", "Error"), ("t", "c", "04T09", "pass"), ("t", "c", "05T09", "FAIL"),
           ("u", "c", "01T09", "FAIL"), ("u", "c", "03T09", "skipped"), ("v", "c", "01T09", "PASS")]
    rows = [{"job_name": "job", "check_name": check, "stage": "s", "source_table_name": "N/A", "target_table_name": table, "threshold": 0,
             "actual_1": 0, "log_message": "m", "check_status": status, "run_time": dt.datetime.fromisoformat(f"2026-01-{at}:00:00")}
            for table, check, at, status in log]
    columns = schemas.QUALITY_LOG.names
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schemas.QUALITY_LOG).write.parquet(f"{tmp_path}/quality_log.parquet")
    assert as_text(quality.quality_incidents(spark, str(tmp_path)).drop("check_name")) == [
        ("t", "2026-01-01 12:00:00", "2026-01-02 09:00:00", "2026-01-04 09:00:00", "2"), ("t", "2026-01-05 09:00:00", "2026-01-05 09:00:00", "None", "1"),
        ("u", "2026-01-01 09:00:00", "2026-01-01 09:00:00", "None", "1")]


def test_clashes_within_a_week(spark, tmp_path):
    # 2026-03-02 is a Monday; the films are numbered 1 to 7 in the order given.
    films = [("a", "2026-03-02", "Drama, Comedy"), ("b", "2026-03-08", "Comedy, Drama, Drama"), ("c", "2026-03-05", "Comedy"), ("d", "2026-03-05", "comedy"),
             ("e", "2026-03-09", "Comedy"), ("f", "2026-03-04", None), ("g", "2026-03-04", "Drama, Comedy, War")]
    write_history(spark, tmp_path, [(film, release, film, genres, "2026-02-01", None) for film, release, genres in films])
    spark.createDataFrame([(film, film, None, None, None, i) for i, (film, _, _) in enumerate(films, 1)],
                          "imdb_id_ref string, movie_title string, poster_url string, genres string, cast_members string, sk_film_release long"
                          ).write.parquet(f"{tmp_path}/film_dim_prior.parquet")
    assert as_text(reports.release_clashes(spark, str(tmp_path)).drop("release_date", "sk_film_release")) == [
        ("a", "3", "2"), ("b", "3", "1"), ("c", "3", "1"), ("d", "0", "None"), ("e", "0", "None"), ("f", "0", "None"), ("g", "3", "1")]


def test_the_slate_as_it_built_up(spark, tmp_path):
    write_history(spark, tmp_path, [
        ("a", "2026-02-01", "A", None, "2026-01-01", None), ("a", "2026-03-01", "A", None, "2026-01-03", None),
        ("b", "2026-01-02", "B", None, "2026-01-01", None), ("c", "2026-02-09", "C", None, "2026-01-02", "2026-01-02"),
        ("c", "2026-02-09", "C", None, "2026-01-04", None), (None, "2026-02-09", "No film", None, "2026-01-01", None)])
    assert as_text(reports.release_slate_history(spark, str(tmp_path))) == [
        ("2026-01-01", "2026-01", "1"), ("2026-01-01", "2026-02", "1"), ("2026-01-02", "2026-01", "1"), ("2026-01-02", "2026-02", "2"),
        ("2026-01-03", "2026-03", "1"), ("2026-01-04", "2026-02", "1"), ("2026-01-04", "2026-03", "1")]


def test_empty_tables_give_no_rows(spark, tmp_path):
    write_history(spark, tmp_path, [])
    assert repaired(spark, tmp_path) == []
    assert as_text(reports.release_slate_history(spark, str(tmp_path))) == []
