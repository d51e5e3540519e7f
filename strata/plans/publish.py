"""Gold jobs: view specs from CSV or a table, and the published views.

Views are renames and optional filters over silver tables, registered as
Spark views so Catalyst inlines them into whatever query reads them; nothing
is materialised.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.views import apply_spec, publish_views, specs_from, store_views, stored_views
from strata.plans.calendar import CALENDAR_LAYER, CALENDAR_TABLE, build_calendar, publish_calendar
from strata.plans.dimensions import (SILVER, build_actor_bridge, build_actor_dimension, build_fact,
                                     build_film_dimension, build_genre_bridge,
                                     build_genre_dimension, latest_films, publish_bridge,
                                     publish_fact, publish_film_dimension, publish_plain)
from strata.plans.inputs import Inputs, work_store
from strata.sources.schemas import VIEW_SPECS
from strata.sources.tables import TableStore

CATALOGUE_SPEC = "Film Catalogue"


def read_view_specs_csv(spark: SparkSession, path: str) -> DataFrame:
    """View specs from a headed CSV (RFC 4180 quoting, doubled inner quotes) with
    the fixed six-column schema; a missing or empty filter becomes ``''``.
    A missing file is an error."""
    specs = (spark.read.schema(VIEW_SPECS)
             .option("header", True).option("quote", '"').option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .option("multiLine", True).option("mode", "FAILFAST").csv(path))
    return specs.withColumn("filter_condition", F.coalesce(F.col("filter_condition"), F.lit("")))


def write_view_specs_csv(specs: DataFrame, path: str) -> None:
    """Write spec rows as CSV: header, every field quoted, inner quotes doubled,
    NULL as an empty field."""
    (specs.coalesce(1).write.option("header", True).option("quoteAll", True)
     .option("escape", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def display_to_column(name: str) -> str:
    return name.lower().replace(" ", "_")


def film_catalogue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film dimension as the "Film Catalogue" spec publishes it."""
    inputs = Inputs(spark, data_dir)
    specs = specs_from(inputs.view_specs.where(F.col("target_view_name") == CATALOGUE_SPEC))
    if not specs:
        raise ValueError(f"no view spec named {CATALOGUE_SPEC!r}")
    view = apply_spec(specs[0], inputs.film_dim)
    return view.select(*[F.col(f"`{c}`").alias(display_to_column(c)) for c in view.columns])


def silver_tables(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> dict:
    """The silver tables a view spec may name, built from the stored inputs."""
    inputs = Inputs(spark, data_dir)
    as_of = as_of or inputs.snapshot_run_day()
    latest = latest_films(inputs.history).checkpoint(eager=True)
    film_dim = build_film_dimension(latest, inputs.film_dim).checkpoint(eager=True)
    prior = inputs.film_dim
    actors = build_actor_dimension(prior, inputs.actor_keys)
    genres = build_genre_dimension(prior)
    return {
        "film_release_dim": film_dim,
        "date_dim": build_calendar(spark, as_of),
        "actor_dim": actors,
        "genre_dim": genres,
        "film_actor_bridge": build_actor_bridge(prior, actors),
        "film_genre_bridge": build_genre_bridge(prior, genres),
        "film_release_fact": build_fact(latest, film_dim),
    }


def gold_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register one view per valid spec over the silver tables; one status row per spec."""
    specs = specs_from(Inputs(spark, data_dir).view_specs)
    outcomes = publish_views(specs, silver_tables(spark, data_dir))
    schema = ("target_view_name string, view_name string, status string, "
              "column_names array<string>")
    return spark.createDataFrame(outcomes, schema)


def stored_views_publish(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """Store the silver tables and one lasting view per valid spec; what a later session finds in each view."""
    inputs, store = Inputs(spark, data_dir), store or work_store(spark, "views")
    latest = latest_films(inputs.history).checkpoint(eager=True)
    films = publish_film_dimension(store, build_film_dimension(latest, inputs.film_dim))
    publish_fact(store, build_fact(latest, films), films)
    actors = publish_plain(store, build_actor_dimension(films, inputs.actor_keys), "actor_dim")
    genres = publish_plain(store, build_genre_dimension(films), "genre_dim")
    publish_bridge(store, build_actor_bridge(films, actors), "film_actor_bridge", "build_members")
    publish_bridge(store, build_genre_bridge(films, genres), "film_genre_bridge", "build_members")
    publish_calendar(store, spark, as_of or inputs.snapshot_run_day())
    silver = ["film_release_dim", "film_release_fact", "actor_dim", "genre_dim", "film_actor_bridge", "film_genre_bridge"]
    store_views(specs_from(inputs.view_specs), store, dict.fromkeys(silver, SILVER) | {CALENDAR_TABLE: CALENDAR_LAYER})

    later = stored_views(spark.newSession(), store.root)
    rows = [(spec.target_view_name, name, view.columns, view.count()) for name, (spec, view) in later.items()]
    return spark.createDataFrame(rows, "target_view_name string, view_name string, column_names array<string>, row_count bigint")


FILM_CATALOGUE_VIEW_SQL = """
SELECT sk_film_release, movie_title AS title, imdb_id_ref AS film_ref, poster_url AS poster
FROM film_dim_prior
"""
