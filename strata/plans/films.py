"""What happened to each film over the snapshot days: its own history, its life on the calendar, its cast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.functions.lists import split_items
from strata.plans.history import daily_sources, history_table, replayed_into
from strata.plans.ingest import ENTRY_KEY, dated_listings
from strata.plans.inputs import Inputs, work_store
from strata.sources.tables import TableStore

FILM_ID = "imdb_id_ref"


def film_keyed_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """A Type 2 history by film rather than by release, so that a moved release date is a new version of the film."""
    sources = daily_sources(Inputs(spark, data_dir), keys=[FILM_ID])
    return replayed_into(history_table(store or work_store(spark, "film-history")), sources, [FILM_ID])


def film_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's life on the release calendar: announced, moved, dropped, returned or released, with the day it showed.

    A film's date on a day is the earliest that it is listed with, past dates aside.  Days are compared with the one before
    in the whole table, so a film that is missing on a day is seen to drop out and to return.
    """
    snaps = Inputs(spark, data_dir).snapshots
    days = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    if not days:
        days = [None]
    calendar = F.array(*(F.lit(d).cast("date") for d in days))
    listed = (snaps.where(F.col(FILM_ID).isNotNull() & (F.col("release_date") >= F.col("snapshot_date")))
              .groupBy(FILM_ID, "snapshot_date").agg(F.min("release_date").alias("release_date"))
              .withColumn("at", F.array_position(calendar, F.col("snapshot_date")).cast("int")))
    film = Window.partitionBy(FILM_ID).orderBy("at")
    listed = listed.withColumns({"before": F.lag("at").over(film), "previous_date": F.lag("release_date").over(film), "after": F.lead("at").over(film)})
    follows = F.coalesce(F.col("before") == F.col("at") - 1, F.lit(False))
    here = (F.when(follows & (F.col("previous_date") < F.col("snapshot_date")), "released")
            .when(follows & (F.col("previous_date") != F.col("release_date")), "moved")
            .when(~follows & F.col("before").isNotNull(), "returned").when(F.col("before").isNull() & (F.col("at") > 1), "announced"))
    shown = listed.select(F.col("snapshot_date").alias("event_date"), FILM_ID, here.alias("event"),
                          F.when(follows, F.col("previous_date")).alias("previous_date"), "release_date").where("event is not null")
    next_day = F.try_element_at(calendar, F.col("at") + 1)
    gone = listed.where((F.col("at") < len(days)) & (F.col("after").isNull() | (F.col("after") > F.col("at") + 1))).select(
        next_day.alias("event_date"), FILM_ID, F.when(F.col("release_date") < next_day, "released").otherwise("dropped").alias("event"),
        F.col("release_date").alias("previous_date"), F.lit(None).cast("date").alias("release_date"))
    return shown.unionByName(gone)


def casting_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who joined or left each film's cast, and when: each version of the film against the one before."""
    film = Window.partitionBy(FILM_ID).orderBy("valid_from_uda")
    cast = F.array_distinct(F.coalesce(split_items("cast_members"), F.array().cast("array<string>")))
    casts = film_keyed_history(spark, data_dir).select(FILM_ID, "valid_from_uda", cast.alias("cast"))
    changes = casts.withColumn("before", F.lag("cast").over(film)).where("before is not null")

    def news(names, change: str) -> DataFrame:
        return changes.select(FILM_ID, F.col("valid_from_uda").alias("changed_on"), F.explode(names).alias("actor_name"), F.lit(change).alias("change"))

    return news(F.array_except("cast", "before"), "joined").unionByName(news(F.array_except("before", "cast"), "left"))


def page_listing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar-page listing against the release date that was known for the film on the day the page was fetched.

    ``current``: the same date; ``outdated``: a date that the film had earlier; ``different``: another one; ``unknown``: the film wasn't known yet.
    """
    versions = film_keyed_history(spark, data_dir).select(
        FILM_ID, "valid_from_uda", F.struct("valid_from_uda", F.coalesce("valid_to_uda", F.lit("9999-12-31").cast("date")).alias("until"),
                                            "release_date").alias("version"))
    films = versions.groupBy(FILM_ID).agg(F.collect_list("version").alias("versions"))  # a film has at most one version a day
    listings = dated_listings(spark, data_dir).select(*ENTRY_KEY, F.col("entry_id").alias(FILM_ID), F.col("release_date").alias("listed_date"),
                                                      utc_date("fetched_at").alias("day"))
    known = F.get(F.filter("versions", lambda v: (v["valid_from_uda"] <= F.col("day")) & (v["until"] >= F.col("day"))), F.lit(0))
    earlier = F.exists("versions", lambda v: (v["valid_from_uda"] < F.col("known.valid_from_uda")) & (v["release_date"] == F.col("listed_date")))
    status = (F.when(F.col("known").isNull(), "unknown").when(F.col("known.release_date") == F.col("listed_date"), "current")
              .when(earlier, "outdated").otherwise("different"))
    return (listings.join(films, FILM_ID, "left").withColumn("known", known)
            .select(*ENTRY_KEY, FILM_ID, "listed_date", F.col("known.release_date").alias("known_date"), status.alias("status")))
