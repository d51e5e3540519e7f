"""Silver jobs: film, actor and genre dimensions, bridges and the release fact.

The film dimension and the fact both start from the same rows: per film,
its newest current history version (latest ``valid_from_uda``, then latest
release date, then smallest merge key).  Film attributes are overwritten
(Type 1); surrogate keys are stable across runs and new keys are dense above
the previous maximum.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.keys import assign_keys, attach_keys, key_high_water
from strata.operators.members import bridge, member_dimension, split_members
from strata.operators.star import (entity_dimension, fact_rows, latest_current_per_entity,
                                   project_available)
from strata.plans.history import SNAPSHOT_LATEST_PER_KEY_SQL, day_source, stored_history
from strata.plans.inputs import Inputs, carried, work_store
from strata.sources.tables import TableStore

FILM_ID, FILM_KEY = "imdb_id_ref", "sk_film_release"
FILM_ATTRIBUTES = ["movie_title", "poster_url", "genres", "cast_members"]
SILVER = "silver"
WANTED_DIMENSION_COLUMNS = ["imdb_id_ref", "movie_title", "release_date", "poster_url", "genres",
                            "cast_members", "box_office"]


def latest_order() -> list[Column]:
    """Which current version of a film wins: newest start, latest date, smallest key, then the greatest attributes."""
    return [F.col("valid_from_uda").desc_nulls_last(), F.col("release_date").desc_nulls_last(),
            F.col("uk_release_id").asc(), *(F.col(c).desc_nulls_last() for c in FILM_ATTRIBUTES)]


def new_film_key_order() -> list[Column]:
    """The order in which new films are numbered: newest start first."""
    return [F.col("valid_from_uda").desc_nulls_last(), F.col("release_date").desc_nulls_last(),
            F.col(FILM_ID).asc()]


def latest_films(history: DataFrame) -> DataFrame:
    return latest_current_per_entity(history, FILM_ID, latest_order())


def build_film_dimension(latest: DataFrame, prior: DataFrame | None) -> DataFrame:
    return entity_dimension(latest, prior, FILM_ID, FILM_KEY, FILM_ATTRIBUTES,
                            new_film_key_order())


def build_fact(latest: DataFrame, film_dim: DataFrame) -> DataFrame:
    return fact_rows(latest, film_dim, FILM_ID, FILM_KEY, "release_date")


def build_actor_dimension(film_dim: DataFrame, previous: DataFrame | None,
                          keep_retired: bool = False) -> DataFrame:
    return member_dimension(film_dim, "cast_members", "actor_name", "sk_actor", previous,
                            keep_retired=keep_retired, with_listed_flag=keep_retired)


def build_genre_dimension(film_dim: DataFrame) -> DataFrame:
    return member_dimension(film_dim, "genres", "genre_name", "sk_genre", None)


def build_actor_bridge(film_dim: DataFrame, actor_dim: DataFrame) -> DataFrame:
    return bridge(film_dim, FILM_KEY, "cast_members", actor_dim, "actor_name", "sk_actor")


def build_genre_bridge(film_dim: DataFrame, genre_dim: DataFrame) -> DataFrame:
    return bridge(film_dim, FILM_KEY, "genres", genre_dim, "genre_name", "sk_genre")


# ---------------------------------------------------------------- gates

def publish_film_dimension(store: TableStore, film_dim: DataFrame,
                           job_name: str = "build_film_dim") -> DataFrame:
    """Check, log and write the film dimension; a failed check raises first."""
    frozen = film_dim.checkpoint(eager=True)
    quality.run_gate(store, [
        quality.duplicate_rows(frozen, job_name, "Silver", "film_release_dim"),
        quality.duplicate_keys(frozen, [FILM_KEY], job_name, "Silver", "film_release_dim"),
        quality.duplicate_keys(frozen, [FILM_ID], job_name, "Silver", "film_release_dim"),
    ])
    store.replace(frozen, SILVER, "film_release_dim")
    return store.read(SILVER, "film_release_dim")


def publish_fact(store: TableStore, fact: DataFrame, film_dim: DataFrame,
                 job_name: str = "build_release_fact") -> DataFrame:
    """Check the fact against the dimension (the dimension is the source), log, write."""
    frozen = fact.checkpoint(eager=True)
    quality.run_gate(store, [
        quality.row_count_match(film_dim, frozen, job_name, "Silver", "film_release_fact",
                                "film_release_dim"),
        quality.duplicate_rows(frozen, job_name, "Silver", "film_release_fact"),
        quality.duplicate_keys(frozen, [FILM_KEY], job_name, "Silver", "film_release_fact"),
    ])
    store.replace(frozen, SILVER, "film_release_fact")
    return store.read(SILVER, "film_release_fact")


def publish_bridge(store: TableStore, rows: DataFrame, name: str, job_name: str) -> DataFrame:
    frozen = rows.checkpoint(eager=True)
    quality.run_gate(store, [quality.duplicate_rows(frozen, job_name, "Silver", name)])
    store.replace(frozen, SILVER, name)
    return store.read(SILVER, name)


def publish_plain(store: TableStore, rows: DataFrame, name: str) -> DataFrame:
    store.replace(rows, SILVER, name)
    return store.read(SILVER, name)


# ---------------------------------------------------------------- jobs
# Publishing jobs carry on from the tables that ``store`` holds; without one they start from the given tables.

def films_of(store: TableStore, inputs: Inputs) -> DataFrame:
    """The film dimension of the previous run."""
    return carried(store, SILVER, "film_release_dim", inputs.film_dim)


def known_actors(store: TableStore, inputs: Inputs) -> DataFrame:
    """The actors and keys of the previous run."""
    return carried(store, SILVER, "actor_dim", inputs.actor_keys)


def latest_release_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, its newest current history version (all ten columns)."""
    return latest_films(Inputs(spark, data_dir).history)


def project_available_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row, projected to the wanted dimension columns it has."""
    return project_available(Inputs(spark, data_dir).history, WANTED_DIMENSION_COLUMNS)


def surrogate_key_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films numbered 1..n in dimension order when no earlier dimension exists."""
    latest = latest_films(Inputs(spark, data_dir).history)
    return assign_keys(latest, None, FILM_ID, FILM_KEY, new_film_key_order()).select(
        FILM_ID, FILM_KEY)


def film_key_assign(spark: SparkSession, data_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Keys for the day's films: known films keep theirs, new ones get the next numbers."""
    inputs = Inputs(spark, data_dir)
    d = d or inputs.snapshot_run_day()
    incoming = (inputs.snapshots.where(F.col("snapshot_date") == F.lit(d))
                .where(F.col(FILM_ID).isNotNull()).select(FILM_ID).distinct())
    return assign_keys(incoming, inputs.film_dim, FILM_ID, FILM_KEY, [F.col(FILM_ID).asc()])


def film_key_lookup(spark: SparkSession, data_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Each deduplicated snapshot row with its known film key, or NULL."""
    inputs = Inputs(spark, data_dir)
    d = d or inputs.snapshot_run_day()
    return attach_keys(day_source(inputs, d), inputs.film_dim, FILM_ID, FILM_KEY)


def film_key_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest film key in use (0 for an empty dimension)."""
    return key_high_water(Inputs(spark, data_dir).film_dim, FILM_KEY)


def film_dimension_build(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Build, check and publish the film dimension from the current history."""
    inputs, store = Inputs(spark, data_dir), store or work_store(spark, "silver")
    film_dim = build_film_dimension(latest_films(stored_history(store, inputs.history)), films_of(store, inputs))
    return publish_film_dimension(store, film_dim)


def actor_dimension_build(spark: SparkSession, data_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Actors of the film dimension's cast lists; known actors keep their keys."""
    inputs, store = Inputs(spark, data_dir), store or work_store(spark, "silver")
    actors = build_actor_dimension(films_of(store, inputs), known_actors(store, inputs))
    return publish_plain(store, actors, "actor_dim")


def actor_keys_retained(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """The actor dimension keeping every previous actor, listed or not."""
    inputs, store = Inputs(spark, data_dir), store or work_store(spark, "silver")
    actors = build_actor_dimension(films_of(store, inputs), known_actors(store, inputs),
                                   keep_retired=True)
    return publish_plain(store, actors, "actor_dim")


def genre_dimension_build(spark: SparkSession, data_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Distinct genre names of the film dimension, numbered in name order."""
    store = store or work_store(spark, "silver")
    genres = build_genre_dimension(films_of(store, Inputs(spark, data_dir)))
    return publish_plain(store, genres, "genre_dim")


def film_actor_bridge_build(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """(film key, actor key) pairs of every film's cast list."""
    inputs, store = Inputs(spark, data_dir), store or work_store(spark, "silver")
    actors = build_actor_dimension(films_of(store, inputs), known_actors(store, inputs))
    pairs = build_actor_bridge(films_of(store, inputs), actors)
    return publish_bridge(store, pairs, "film_actor_bridge",
                          "build_members")


def film_genre_bridge_build(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """(film key, genre key) pairs of every film's genre list."""
    store = store or work_store(spark, "silver")
    film_dim = films_of(store, Inputs(spark, data_dir))
    pairs = build_genre_bridge(film_dim, build_genre_dimension(film_dim))
    return publish_bridge(store, pairs, "film_genre_bridge",
                          "build_members")


def cast_member_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per named actor of each film's cast list, with its 1-based position."""
    return split_members(Inputs(spark, data_dir).film_dim, [FILM_ID], "cast_members",
                         "actor_name", position_col="position").select(
        FILM_ID, "position", "actor_name")


def distinct_cast_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cast name across all snapshots, with the films naming it.

    Rows are first reduced to distinct (film, list) pairs, so a list repeated
    on every snapshot day is split once, not once per day.
    """
    snaps = Inputs(spark, data_dir).snapshots.select(FILM_ID, "cast_members").distinct()
    items = split_members(snaps, [FILM_ID], "cast_members", "actor_name")
    return items.groupBy("actor_name").agg(F.countDistinct(FILM_ID).cast("long")
                                           .alias("film_count"))


def cast_key_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's cast names resolved to existing actor keys; unknown names drop."""
    inputs = Inputs(spark, data_dir)
    items = split_members(inputs.film_dim, [FILM_ID, FILM_KEY], "cast_members", "actor_name")
    return (items.join(inputs.actor_keys, "actor_name", "inner")
            .select(FILM_ID, FILM_KEY, "sk_actor").distinct())


def release_fact_build(spark: SparkSession, data_dir: str,
                       store: TableStore | None = None) -> DataFrame:
    """Build, check and publish the release fact: one row per film."""
    inputs, store = Inputs(spark, data_dir), store or work_store(spark, "silver")
    latest = latest_films(stored_history(store, inputs.history)).checkpoint(eager=True)
    film_dim = build_film_dimension(latest, films_of(store, inputs)).checkpoint(eager=True)
    return publish_fact(store, build_fact(latest, film_dim), film_dim)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Unicode whitespace as Java's \s in Unicode mode sees it, for RE2.
_WS = r"[\s\p{Z}\x{0085}\x{000B}]"


def list_items_sql(col: str) -> str:
    """DuckDB expression: split on ', ', strip Unicode whitespace, drop empty items."""
    return (f"list_filter(list_transform(string_split({col}, ', '), "
            f"lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '')")


LATEST_RELEASE_PER_FILM_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY imdb_id_ref
      ORDER BY valid_from_uda DESC NULLS LAST, release_date DESC NULLS LAST, uk_release_id, movie_title DESC NULLS LAST,
               poster_url DESC NULLS LAST, genres DESC NULLS LAST, cast_members DESC NULLS LAST) AS rn
  FROM release_history WHERE is_current_uda AND imdb_id_ref IS NOT NULL) AS r
WHERE rn = 1
"""

FILM_DIMENSION_BUILD_SQL = f"""
WITH latest AS ({LATEST_RELEASE_PER_FILM_SQL}),
     m AS (SELECT coalesce(max(sk_film_release), 0) AS m FROM film_dim_prior)
SELECT l.imdb_id_ref, l.movie_title, l.poster_url, l.genres, l.cast_members,
       CAST(coalesce(p.sk_film_release, (SELECT m FROM m) + row_number() OVER (
           PARTITION BY p.sk_film_release IS NULL
           ORDER BY l.valid_from_uda DESC NULLS LAST, l.release_date DESC NULLS LAST,
                    l.imdb_id_ref)) AS BIGINT) AS sk_film_release
FROM latest l LEFT JOIN film_dim_prior p USING (imdb_id_ref)
"""

SURROGATE_KEY_INITIAL_SQL = f"""
SELECT imdb_id_ref, CAST(row_number() OVER (
    ORDER BY valid_from_uda DESC NULLS LAST, release_date DESC NULLS LAST, imdb_id_ref)
    AS BIGINT) AS sk_film_release
FROM ({LATEST_RELEASE_PER_FILM_SQL}) AS l
"""

PROJECT_AVAILABLE_COLUMNS_SQL = """
SELECT imdb_id_ref, movie_title, release_date, poster_url, genres, cast_members
FROM release_history
"""

FILM_KEY_ASSIGN_SQL = """
WITH inc AS (SELECT DISTINCT imdb_id_ref FROM release_snapshots
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM release_snapshots)
               AND imdb_id_ref IS NOT NULL),
     m AS (SELECT coalesce(max(sk_film_release), 0) AS m FROM film_dim_prior)
SELECT i.imdb_id_ref,
       CAST(coalesce(p.sk_film_release, (SELECT m FROM m) + row_number() OVER (
           PARTITION BY p.sk_film_release IS NULL ORDER BY i.imdb_id_ref)) AS BIGINT)
         AS sk_film_release,
       p.sk_film_release IS NULL AS is_new
FROM inc i LEFT JOIN film_dim_prior p USING (imdb_id_ref)
"""

FILM_KEY_HIGH_WATER_SQL = """
SELECT CAST(coalesce(max(sk_film_release), 0) AS BIGINT) AS max_key FROM film_dim_prior
"""

ACTOR_DIMENSION_BUILD_SQL = f"""
WITH items AS (SELECT DISTINCT unnest({list_items_sql('cast_members')}) AS actor_name
               FROM film_dim_prior),
     m AS (SELECT coalesce(max(sk_actor), 0) AS m FROM actor_keys)
SELECT i.actor_name,
       CAST(coalesce(a.sk_actor, (SELECT m FROM m) + row_number() OVER (
           PARTITION BY a.sk_actor IS NULL ORDER BY i.actor_name)) AS BIGINT) AS sk_actor
FROM items i LEFT JOIN actor_keys a USING (actor_name)
"""

ACTOR_KEYS_RETAINED_SQL = f"""
WITH items AS (SELECT DISTINCT unnest({list_items_sql('cast_members')}) AS actor_name
               FROM film_dim_prior),
     m AS (SELECT coalesce(max(sk_actor), 0) AS m FROM actor_keys)
SELECT actor_name, sk_actor, actor_name IN (SELECT actor_name FROM items) AS is_listed
FROM actor_keys
UNION ALL
SELECT actor_name, CAST((SELECT m FROM m) + row_number() OVER (ORDER BY actor_name) AS BIGINT),
       true
FROM items WHERE actor_name NOT IN (SELECT actor_name FROM actor_keys)
"""

GENRE_DIMENSION_BUILD_SQL = f"""
SELECT genre_name, CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS sk_genre
FROM (SELECT DISTINCT unnest({list_items_sql('genres')}) AS genre_name FROM film_dim_prior) g
"""

FILM_ACTOR_BRIDGE_BUILD_SQL = f"""
WITH actors AS ({ACTOR_DIMENSION_BUILD_SQL}),
     items AS (SELECT sk_film_release, unnest({list_items_sql('cast_members')}) AS actor_name
               FROM film_dim_prior)
SELECT DISTINCT i.sk_film_release, a.sk_actor FROM items i JOIN actors a USING (actor_name)
"""

FILM_GENRE_BRIDGE_BUILD_SQL = f"""
WITH genres AS ({GENRE_DIMENSION_BUILD_SQL}),
     items AS (SELECT sk_film_release, unnest({list_items_sql('genres')}) AS genre_name
               FROM film_dim_prior)
SELECT DISTINCT i.sk_film_release, g.sk_genre FROM items i JOIN genres g USING (genre_name)
"""

CAST_MEMBER_SPLIT_SQL = f"""
SELECT imdb_id_ref, CAST(generate_subscripts(items, 1) AS INTEGER) AS position,
       unnest(items) AS actor_name
FROM (SELECT imdb_id_ref, {list_items_sql('cast_members')} AS items FROM film_dim_prior
      WHERE cast_members IS NOT NULL) AS f
"""

DISTINCT_CAST_MEMBERS_SQL = f"""
SELECT actor_name, CAST(count(DISTINCT imdb_id_ref) AS BIGINT) AS film_count
FROM (SELECT imdb_id_ref, unnest({list_items_sql('cast_members')}) AS actor_name
      FROM release_snapshots) AS i
GROUP BY actor_name
"""

CAST_KEY_RESOLVE_SQL = f"""
SELECT DISTINCT i.imdb_id_ref, i.sk_film_release, a.sk_actor
FROM (SELECT imdb_id_ref, sk_film_release, unnest({list_items_sql('cast_members')}) AS actor_name
      FROM film_dim_prior) AS i
JOIN actor_keys a USING (actor_name)
"""

RELEASE_FACT_BUILD_SQL = f"""
WITH latest AS ({LATEST_RELEASE_PER_FILM_SQL}), dim AS ({FILM_DIMENSION_BUILD_SQL})
SELECT d.sk_film_release,
       CAST(year(l.release_date) * 10000 + month(l.release_date) * 100 + day(l.release_date)
            AS INTEGER) AS sk_date,
       CAST(1 AS INTEGER) AS release_count
FROM latest l JOIN dim d USING (imdb_id_ref)
"""

FILM_KEY_LOOKUP_SQL = f"""
SELECT s.*, p.sk_film_release
FROM ({SNAPSHOT_LATEST_PER_KEY_SQL}) AS s
LEFT JOIN film_dim_prior p ON s.imdb_id_ref IS NOT DISTINCT FROM p.imdb_id_ref
"""
