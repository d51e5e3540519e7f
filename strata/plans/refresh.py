"""One day of the warehouse, end to end.

Steps, in order: stored pages to landing rows, the landing duplicate checks
(logged), one row per merge key, the history merge, the calendar, the film
dimension, actor and genre dimensions, both bridges, the fact, the release
report and the published views.  Every gated table is checked on the same
materialised rows it is written from, and each later step reads the tables
the earlier steps wrote, so a step's plan never re-derives its inputs and a
failed gate stops the run with everything before it intact.  A store that holds an earlier day
carries on from it: its history, its film and actor keys, its quality log.

This is a plain composition of the library's jobs, not a scheduler: steps
run in sequence in one session and share data only through tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators import quality
from strata.operators.latest import greatest_per_key
from strata.operators.views import publish_views, specs_from
from strata.plans.calendar import CALENDAR_LAYER, CALENDAR_TABLE, publish_calendar
from strata.plans.dimensions import (SILVER, build_actor_bridge, build_actor_dimension,
                                     build_fact, build_film_dimension, build_genre_bridge,
                                     build_genre_dimension, latest_films, publish_bridge,
                                     publish_fact, publish_film_dimension, publish_plain)
from strata.plans.history import BRONZE_LAYER, HISTORY_TABLE, MERGE_KEY, merge_into_store
from strata.plans.ingest import ingest_pages
from strata.plans.inputs import Inputs, carried, work_store
from strata.plans.reports import Star, upcoming_report_rows
from strata.sources.schemas import LANDING_COLUMNS
from strata.sources.tables import TableStore

SUMMARY_SCHEMA = "step int, name string, layer string, table_name string, rows bigint"


def refresh_day(spark: SparkSession, inputs: Inputs, store: TableStore,
                as_of: _dt.date) -> list[tuple]:
    """Run every step for ``as_of``; returns (step, name, layer, table, rows) rows."""
    done: list[tuple] = []

    def record(name: str, layer: str, table: str) -> None:
        rows = store.written.get((layer, table))
        if rows is None:  # left by an earlier day
            rows = store.read(layer, table).count() if store.exists(layer, table) else 0
        done.append((len(done) + 1, name, layer, table, rows))

    if not store.exists("main", "quality_log"):
        store.replace(inputs.quality_log, "main", "quality_log")
    record("seed quality log", "main", "quality_log")

    landing = ingest_pages(inputs.pages, as_of, store)
    quality.append_to_log(store, quality.log_rows([
        quality.duplicate_rows(landing.select(*LANDING_COLUMNS), "load_landing", "Landing",
                               "uk_releases"),
        quality.duplicate_keys(landing, [MERGE_KEY], "load_landing", "Landing", "uk_releases"),
    ]))
    record("landing", "landing", "uk_releases")

    source = greatest_per_key(landing, [MERGE_KEY],
                              ["fetched_at", "page_id", "group_index", "entry_index"],
                              carry=LANDING_COLUMNS[1:]).select(*LANDING_COLUMNS)
    history = merge_into_store(store, inputs.history, source, as_of)
    done.append((len(done) + 1, "history merge", BRONZE_LAYER, HISTORY_TABLE, history.count()))

    publish_calendar(store, spark, as_of)
    record("calendar", CALENDAR_LAYER, CALENDAR_TABLE)

    latest = latest_films(history).checkpoint(eager=True)
    film_dim = publish_film_dimension(store, build_film_dimension(
        latest, carried(store, SILVER, "film_release_dim", inputs.film_dim)))
    record("film dimension", SILVER, "film_release_dim")

    actors = publish_plain(store, build_actor_dimension(
        film_dim, carried(store, SILVER, "actor_dim", inputs.actor_keys)), "actor_dim")
    record("actor dimension", SILVER, "actor_dim")
    genres = publish_plain(store, build_genre_dimension(film_dim), "genre_dim")
    record("genre dimension", SILVER, "genre_dim")
    publish_bridge(store, build_actor_bridge(film_dim, actors), "film_actor_bridge",
                   "build_members")
    record("actor bridge", SILVER, "film_actor_bridge")
    publish_bridge(store, build_genre_bridge(film_dim, genres), "film_genre_bridge",
                   "build_members")
    record("genre bridge", SILVER, "film_genre_bridge")
    publish_fact(store, build_fact(latest, film_dim), film_dim)
    record("fact", SILVER, "film_release_fact")

    star = Star(store.read(SILVER, "film_release_dim"), store.read(SILVER, "film_release_fact"),
                store.read(CALENDAR_LAYER, CALENDAR_TABLE), as_of)
    store.replace(upcoming_report_rows(star), "gold", "upcoming_releases")
    record("release report", "gold", "upcoming_releases")

    tables = {name: store.read(SILVER, name) for name in
              ["film_release_dim", "actor_dim", "genre_dim", "film_actor_bridge",
               "film_genre_bridge", "film_release_fact"]}
    tables["date_dim"] = store.read(CALENDAR_LAYER, CALENDAR_TABLE)
    outcomes = publish_views(specs_from(inputs.view_specs), tables)
    created = sum(1 for o in outcomes if o[2] == "created")
    done.append((len(done) + 1, "views", "gold", "views created", created))
    record("quality log", "main", "quality_log")
    return done


def daily_warehouse_refresh(spark: SparkSession, data_dir: str,
                            as_of: _dt.date | None = None, store: TableStore | None = None) -> DataFrame:
    """Run one day end to end; one summary row per step.

    The day builds on what ``store`` holds from earlier days; without a store, on the given tables.
    """
    inputs = Inputs(spark, data_dir)
    as_of = as_of or inputs.pages_run_day()
    steps = refresh_day(spark, inputs, store or work_store(spark, "warehouse"), as_of)
    return spark.createDataFrame(steps, SUMMARY_SCHEMA)

