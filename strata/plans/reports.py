"""Gold-side datasets over the star schema: star rows, counts and the release report.

The star join is fact to film dimension on the film key (both grow with the
data, so Spark shuffles or co-partitions them) and fact to calendar on the
date key.  The calendar is broadcast: its size is fixed by its range
(start to run day + 730 days), known before the join, not by the data.
Facts whose date falls outside the calendar drop out here, as in the
report; the fact table itself keeps them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.lists import split_items
from strata.functions.text import has_url, ranked_label, safe_label
from strata.plans.calendar import build_calendar, date_dimension_sql
from strata.plans.dimensions import (FILM_DIMENSION_BUILD_SQL, FILM_ID, FILM_KEY,
                                     LATEST_RELEASE_PER_FILM_SQL, RELEASE_FACT_BUILD_SQL,
                                     build_actor_bridge, build_actor_dimension, build_fact,
                                     build_film_dimension, build_genre_bridge,
                                     build_genre_dimension, latest_films, list_items_sql)
from strata.plans.inputs import Inputs, work_store
from strata.operators.profile import column_length_profile as profile_columns
from strata.operators.scd2 import newest_by_day

REPORT_SIZE = 20
TOP_ACTORS = 100


class Star:
    """The film dimension, fact and calendar of one run, built once and shared.

    The latest rows per film feed both the dimension and the fact, so they
    are computed once and checkpointed rather than recomputed per consumer.
    """

    def __init__(self, film_dim: DataFrame, fact: DataFrame, calendar: DataFrame,
                 as_of: _dt.date, inputs: Inputs | None = None):
        self.film_dim, self.fact, self.calendar = film_dim, fact, calendar
        self.as_of, self.inputs = as_of, inputs

    @classmethod
    def build(cls, spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> "Star":
        inputs = Inputs(spark, data_dir)
        as_of = as_of or inputs.history_run_day()
        latest = latest_films(inputs.history).checkpoint(eager=True)
        film_dim = build_film_dimension(latest, inputs.film_dim).checkpoint(eager=True)
        return cls(film_dim, build_fact(latest, film_dim), build_calendar(spark, as_of), as_of,
                   inputs)

    def rows(self) -> DataFrame:
        """Fact joined to film and calendar: one descriptive row per film release."""
        cal = F.broadcast(self.calendar.select(
            "sk_date", "date_actual", "day_name", "week_of_year", "year_actual", "day_offset"))
        return (self.fact.join(self.film_dim, FILM_KEY, "inner")
                .join(cal, "sk_date", "inner"))

    def upcoming(self) -> DataFrame:
        return self.rows().where(F.col("day_offset") >= 0)


def release_star_rows(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """One row per fact with its film and calendar attributes."""
    return Star.build(spark, data_dir, as_of).rows().select(
        FILM_KEY, FILM_ID, "movie_title", "date_actual", "day_name", "week_of_year",
        "day_offset", "release_count")


def weekly_release_counts(spark: SparkSession, data_dir: str,
                          as_of: _dt.date | None = None) -> DataFrame:
    """Upcoming releases per (calendar year, ISO week)."""
    return (Star.build(spark, data_dir, as_of).upcoming()
            .groupBy("year_actual", "week_of_year")
            .agg(F.count(F.lit(1)).cast("long").alias("film_count"),
                 F.sum("release_count").cast("long").alias("total_releases")))


def genre_release_counts(spark: SparkSession, data_dir: str,
                         as_of: _dt.date | None = None) -> DataFrame:
    """Distinct upcoming films per genre and release month, through the genre bridge."""
    star = Star.build(spark, data_dir, as_of)
    genres = build_genre_dimension(star.film_dim)
    links = build_genre_bridge(star.film_dim, genres).join(genres, "sk_genre")
    films = star.upcoming().select(FILM_KEY, F.date_format("date_actual", "yyyy-MM")
                                   .alias("release_month"))
    return (films.join(links, FILM_KEY, "inner")
            .groupBy("genre_name", "release_month")
            .agg(F.countDistinct(FILM_KEY).cast("long").alias("film_count")))


def actor_release_counts(spark: SparkSession, data_dir: str,
                         as_of: _dt.date | None = None) -> DataFrame:
    """The 100 actors in most upcoming films, ties by name in code-point order."""
    star = Star.build(spark, data_dir, as_of)
    actors = build_actor_dimension(star.film_dim, star.inputs.actor_keys)
    links = build_actor_bridge(star.film_dim, actors)
    counts = (star.upcoming().select(FILM_KEY).join(links, FILM_KEY, "inner")
              .groupBy("sk_actor").agg(F.countDistinct(FILM_KEY).cast("long").alias("film_count"))
              .join(actors, "sk_actor", "inner"))
    top = counts.orderBy(F.col("film_count").desc(), F.col("actor_name").asc()).limit(TOP_ACTORS)
    rank = F.row_number().over(Window.orderBy(F.col("film_count").desc(), F.col("actor_name")))
    return top.select(rank.cast("int").alias("rank"), "actor_name", "sk_actor", "film_count")


def release_clashes(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """How many films open in the same week as each upcoming film with a genre in common, and which of them shares most.

    Films of a week with the same set of genres have the same rivals, so sets are compared, not films: a crowded week costs no
    more than its different sets.
    """
    group = ["week", "genre_set"]
    films = Star.build(spark, data_dir, as_of).upcoming().select(
        FILM_KEY, "movie_title", F.col("date_actual").alias("release_date"), F.trunc("date_actual", "week").alias("week"),
        F.array_sort(F.array_distinct(F.coalesce(split_items("genres"), F.array().cast("array<string>")))).alias("genre_set"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(FILM_KEY))
    first_two = (films.select(*group, FILM_KEY).withColumn("place", place).where("place <= 2")
                 .groupBy(*group).agg(F.min(FILM_KEY).alias("first"), F.max(F.when(F.col("place") == 2, F.col(FILM_KEY))).alias("second")))
    sets = films.groupBy(*group).agg(F.count("*").alias("films")).join(first_two, group).checkpoint()
    genres = sets.withColumn("genre", F.explode("genre_set"))
    others = genres.select("week", "genre", F.col("genre_set").alias("other_set"), F.col("films").alias("other_films"),
                           F.col("first").alias("closest"))
    shared = (genres.join(others, ["week", "genre"]).groupBy(*group, "other_set", "other_films", "closest")
              .agg((-F.count("*")).alias("order")))
    best = F.struct("order", "closest")
    rivals = shared.groupBy(*group).agg((F.sum("other_films") - 1).alias("rival_count"),
                                        F.min(F.when(F.col("genre_set") != F.col("other_set"), best)).alias("beside"))
    sibling = F.when(F.col(FILM_KEY) == F.col("first"), F.col("second")).otherwise(F.col("first"))
    within = F.when(sibling.isNotNull(), F.struct((-F.size("genre_set")).cast("long").alias("order"), sibling.alias("closest")))
    return films.join(sets.join(rivals, group), group, "left").select(
        FILM_KEY, "movie_title", "release_date", F.coalesce("rival_count", F.lit(0)).cast("long").alias("rival_count"),
        F.least(within, "beside")["closest"].alias("closest_rival"))


def release_slate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every past day, how many films were then expected in each coming month.

    A film's expected date holds over a run of days, which counts as one more film on its first day and one less after its last;
    running totals over these changes give the counts, so no film is laid out day by day.
    """
    history = Inputs(spark, data_dir).history
    last = F.lit(history.agg(F.max("valid_from_uda")).first()[0]).cast("date")
    expected = newest_by_day(history, [FILM_ID], ["release_date"]).select(
        F.date_format("release_date", "yyyy-MM").alias("release_month"), "valid_from_uda",
        F.least("valid_to_uda", "release_date", last).alias("until")).where("valid_from_uda <= until and release_month is not null")
    changes = F.array(F.struct(F.col("valid_from_uda").alias("day"), F.lit(1).alias("films")),
                      F.struct(F.date_add("until", 1).alias("day"), F.lit(-1).alias("films")))
    by_day = Window.partitionBy("release_month").orderBy("day")
    totals = (expected.select("release_month", F.inline(changes)).groupBy("release_month", "day").agg(F.sum("films").alias("films"))
              .select("release_month", "day", F.sum("films").over(by_day).alias("film_count"), F.lead("day").over(by_day).alias("next_day")))
    return totals.where("film_count > 0").select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("known_on"), "release_month", "film_count")


def upcoming_report_rows(star: Star, size: int = REPORT_SIZE) -> DataFrame:
    """The next ``size`` releases on or after the run day with rank, label and link flag.

    The limit is the report's purpose; ``orderBy`` + ``limit`` plans as a
    top-k, and only the kept rows are ranked.
    """
    rows = (star.rows().where(F.col("date_actual") >= F.lit(star.as_of))
            .select(FILM_KEY, "movie_title", F.col("date_actual").alias("release_date"),
                    "poster_url", "genres", "cast_members"))
    top = rows.orderBy("release_date", FILM_KEY).limit(size)
    rank = F.row_number().over(Window.orderBy("release_date", FILM_KEY)).cast("int")
    ranked = top.withColumn("rank", rank)
    return ranked.select("rank", FILM_KEY, "movie_title", "release_date", "poster_url", "genres",
                         "cast_members", ranked_label("rank", "movie_title").alias("label"),
                         has_url("poster_url").alias("has_poster_url"))


def upcoming_releases_report(spark: SparkSession, data_dir: str,
                             as_of: _dt.date | None = None) -> DataFrame:
    """Write and return the next-20-releases report dataset."""
    report = upcoming_report_rows(Star.build(spark, data_dir, as_of))
    store = work_store(spark, "reports")
    store.replace(report, "gold", "upcoming_releases")
    return store.read("gold", "upcoming_releases")


PREVIEW_ROWS = 5


def film_preview(spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """A few rows of the film dimension to eyeball after a load, lowest keys first.

    The limit is the point of a preview; ordering by the key makes it the
    same rows on every run, planned as a top-k rather than a full sort.
    """
    return Inputs(spark, data_dir).film_dim.orderBy(FILM_KEY).limit(rows)


def safe_title_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's display label: letters, digits, space, '-', '_'; 31 code points."""
    return Inputs(spark, data_dir).film_dim.select(FILM_ID, safe_label("movie_title")
                                                   .alias("title_label"))


def column_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest rendered value and display width of each film-dimension column."""
    return profile_columns(Inputs(spark, data_dir).film_dim)


# ---------------------------------------------------------------- reference SQL (DuckDB)

HISTORY_RUN_DAY_SQL = "(SELECT max(valid_from_uda) + 1 FROM release_history)"

STAR_ROWS_CTE = f"""
latest AS ({LATEST_RELEASE_PER_FILM_SQL}),
dim AS ({FILM_DIMENSION_BUILD_SQL}),
fact AS ({RELEASE_FACT_BUILD_SQL}),
cal AS ({date_dimension_sql(HISTORY_RUN_DAY_SQL)}),
star AS (SELECT f.sk_film_release, d.imdb_id_ref, d.movie_title, d.poster_url, d.genres,
                d.cast_members, c.date_actual, c.day_name, c.week_of_year, c.year_actual,
                c.day_offset, f.release_count
         FROM fact f JOIN dim d USING (sk_film_release) JOIN cal c USING (sk_date))
"""

RELEASE_STAR_ROWS_SQL = f"""
WITH {STAR_ROWS_CTE}
SELECT sk_film_release, imdb_id_ref, movie_title, date_actual, day_name, week_of_year,
       day_offset, release_count FROM star
"""

WEEKLY_RELEASE_COUNTS_SQL = f"""
WITH {STAR_ROWS_CTE}
SELECT year_actual, week_of_year, CAST(count(*) AS BIGINT) AS film_count,
       CAST(sum(release_count) AS BIGINT) AS total_releases
FROM star WHERE day_offset >= 0 GROUP BY 1, 2
"""

GENRE_RELEASE_COUNTS_SQL = f"""
WITH {STAR_ROWS_CTE},
genre_items AS (SELECT sk_film_release, unnest({list_items_sql('genres')}) AS genre_name
                FROM dim)
SELECT g.genre_name, strftime(s.date_actual, '%Y-%m') AS release_month,
       CAST(count(DISTINCT s.sk_film_release) AS BIGINT) AS film_count
FROM star s JOIN genre_items g USING (sk_film_release)
WHERE s.day_offset >= 0 GROUP BY 1, 2
"""

ACTOR_RELEASE_COUNTS_SQL = f"""
WITH {STAR_ROWS_CTE},
items AS (SELECT DISTINCT unnest({list_items_sql('cast_members')}) AS actor_name FROM dim),
m AS (SELECT coalesce(max(sk_actor), 0) AS m FROM actor_keys),
actors AS (SELECT i.actor_name,
                  CAST(coalesce(a.sk_actor, (SELECT m FROM m) + row_number() OVER (
                      PARTITION BY a.sk_actor IS NULL ORDER BY i.actor_name)) AS BIGINT) AS sk_actor
           FROM items i LEFT JOIN actor_keys a USING (actor_name)),
links AS (SELECT sk_film_release, unnest({list_items_sql('cast_members')}) AS actor_name FROM dim),
counts AS (SELECT a.actor_name, a.sk_actor, count(DISTINCT s.sk_film_release) AS film_count
           FROM star s JOIN links l USING (sk_film_release) JOIN actors a USING (actor_name)
           WHERE s.day_offset >= 0 GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY film_count DESC, actor_name) AS INTEGER) AS rank,
       actor_name, sk_actor, CAST(film_count AS BIGINT) AS film_count
FROM counts ORDER BY film_count DESC, actor_name LIMIT 100
"""

RELEASE_CLASHES_SQL = f"""
WITH {STAR_ROWS_CTE},
films AS (SELECT sk_film_release, movie_title, date_actual AS release_date, date_trunc('week', date_actual) AS week,
                 list_distinct({list_items_sql('genres')}) AS genre_set
          FROM star WHERE day_offset >= 0),
pairs AS (SELECT a.sk_film_release, b.sk_film_release AS rival, len(list_intersect(a.genre_set, b.genre_set)) AS shared
          FROM films a JOIN films b ON a.week = b.week AND a.sk_film_release <> b.sk_film_release
          WHERE list_has_any(a.genre_set, b.genre_set))
SELECT f.sk_film_release, any_value(f.movie_title), any_value(f.release_date), count(p.rival),
       first(p.rival ORDER BY p.shared DESC, p.rival)
FROM films f LEFT JOIN pairs p USING (sk_film_release) GROUP BY 1
"""

RELEASE_SLATE_HISTORY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(valid_from_uda), max(valid_from_uda), INTERVAL 1 DAY)) AS DATE) AS t
              FROM release_history),
     expected AS (SELECT t, release_date FROM days JOIN release_history
                    ON valid_from_uda <= t AND (valid_to_uda IS NULL OR valid_to_uda >= t)
                  WHERE imdb_id_ref IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY t, imdb_id_ref ORDER BY valid_from_uda DESC, release_date DESC) = 1)
SELECT t AS known_on, strftime(release_date, '%Y-%m') AS release_month, count(*) AS film_count
FROM expected WHERE release_date >= t GROUP BY 1, 2
"""

UPCOMING_RELEASES_REPORT_SQL = f"""
WITH {STAR_ROWS_CTE},
top AS (SELECT sk_film_release, movie_title, date_actual AS release_date, poster_url, genres,
               cast_members,
               row_number() OVER (ORDER BY date_actual, sk_film_release) AS rn
        FROM star WHERE date_actual >= {HISTORY_RUN_DAY_SQL})
SELECT CAST(rn AS INTEGER) AS rank, sk_film_release, movie_title, release_date, poster_url,
       genres, cast_members,
       CAST(rn AS VARCHAR) || '_' ||
         substring(regexp_replace(movie_title, '[^A-Za-z0-9 _-]', '', 'g'), 1, 25) AS label,
       coalesce(starts_with(poster_url, 'http'), false) AS has_poster_url
FROM top WHERE rn <= 20
"""

FILM_PREVIEW_SQL = """
SELECT * FROM film_dim_prior ORDER BY sk_film_release LIMIT 5
"""

SAFE_TITLE_LABEL_SQL = r"""
SELECT imdb_id_ref,
       substring(regexp_replace(movie_title, '[^\p{L}\p{N} _-]', '', 'g'), 1, 31) AS title_label
FROM film_dim_prior
"""


def _profile_sql(columns: list[str], table: str) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{c}' AS column_name, "
            f"CAST(coalesce(max(length(CAST({c} AS VARCHAR))), 0) AS INTEGER) AS max_length, "
            f"CAST(least(greatest(coalesce(max(length(CAST({c} AS VARCHAR))), 0), {len(c)}) + 2, 50)"
            f" AS INTEGER) AS width FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_LENGTH_PROFILE_SQL = _profile_sql(
    ["imdb_id_ref", "movie_title", "poster_url", "genres", "cast_members", "sk_film_release"],
    "film_dim_prior")
