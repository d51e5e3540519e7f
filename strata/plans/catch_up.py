"""Catching up: many snapshot days brought into the warehouse together.

The days that are due are computed in one pass over their rows instead of one run of jobs per day.  From one day to the next most rows of a
table stay the same, so each is stored once with the days on which it holds (:mod:`strata.operators.spans`), and the tables of any single day can
be read from that.  A day counts once its row is in ``finished_days``, which is written after all of its tables; readers go by that, so they
never see the tables of two days mixed, and a restart goes on from the last finished day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import date_key
from strata.operators import quality, scd2
from strata.operators.keys import dense_sequence, high_water_value, keys_over_loads
from strata.operators.members import split_members
from strata.operators.spans import HELD_FROM, HELD_UNTIL, SPAN, first_on_each_day, joined_up, on_day
from strata.plans.dimensions import (FILM_ATTRIBUTES, FILM_ID, FILM_KEY, SILVER, latest_order,
                                     new_film_key_order)
from strata.plans.history import MERGE_KEY, daily_sources, history_table, latest_per_merge_key
from strata.plans.inputs import Inputs, work_store
from strata.sources.history_table import DAY
from strata.sources.schemas import HISTORY_COLUMNS
from strata.sources.tables import TableStore, path_exists, write_partitions

JOB = "catch_up"
DAYS_AT_ONCE = 100
FILMS, ACTORS, BRIDGE, FACT = "film_release_dim", "actor_dim", "film_actor_bridge", "film_release_fact"
ONE_DAY = _dt.timedelta(days=1)


class DayTables:
    """The warehouse's tables in ``store`` as each finished day left them.

    Days that were brought in together share a partition, named by the last of them.
    """

    def __init__(self, store: TableStore):
        self.store, self.spark, self.progress = store, store.spark, store.table_dir("main", "finished_days")

    def _finished(self) -> DataFrame:
        return self.spark.read.schema(f"{DAY} date, stored_with date").parquet(self.progress)

    def last_finished(self) -> _dt.date | None:
        if not path_exists(self.spark, self.progress):
            return None
        return self._finished().agg(F.max(DAY)).first()[0]

    def finish(self, days: list[_dt.date]) -> None:
        rows = self.spark.createDataFrame([(d, days[-1]) for d in days], f"{DAY} date, stored_with date")
        rows.coalesce(1).write.mode("append").parquet(self.progress)

    def stored_with(self, day: _dt.date) -> _dt.date:
        """The partition that holds the tables of ``day``."""
        row = self._finished().where(F.col(DAY) == F.lit(day)).first()
        if row is None:
            raise ValueError(f"{day} is not finished")
        return row["stored_with"]

    def read(self, name: str, day: _dt.date) -> DataFrame:
        rows = self.spark.read.parquet(self.store.table_dir(SILVER, name))
        return on_day(rows.where(F.col(DAY) == F.lit(self.stored_with(day))), day).drop(DAY)

    def write(self, rows: DataFrame, name: str) -> None:
        write_partitions(rows.hint("rebalance"), self.store.table_dir(SILVER, name), DAY)

    def history(self, day: _dt.date) -> DataFrame:
        """The whole history after ``day``: versions that a later day of the same partition closed are open again."""
        last, closed = self.stored_with(day), ~scd2.is_current()
        own = F.col(DAY) == F.lit(last)
        reopened = own & closed & (F.col(scd2.VALID_TO) >= F.lit(day))
        rows = history_table(self.store).rows().where((own & (F.col(scd2.VALID_FROM) <= F.lit(day))) | (closed & (F.col(DAY) < F.lit(last))))
        return rows.withColumns({scd2.VALID_TO: F.when(~reopened, F.col(scd2.VALID_TO)),
                                 scd2.IS_CURRENT: reopened | F.col(scd2.IS_CURRENT)}).select(*HISTORY_COLUMNS)


def current_spans(versions: DataFrame, days: list[_dt.date]) -> DataFrame:
    """The replayed ``versions`` with the days, of ``days``, after whose merge each is current."""
    spans = scd2.current_rows(versions).withColumns({
        HELD_FROM: F.coalesce(scd2.OPENED, F.lit(days[0])), HELD_UNTIL: F.coalesce(scd2.NEXT_OPEN, scd2.FIRST_OPEN, F.lit(days[-1] + ONE_DAY))})
    return spans.where(F.col(HELD_FROM) < F.col(HELD_UNTIL)).select(*HISTORY_COLUMNS, *SPAN)


def batches(due: list[_dt.date], ends: Collection[_dt.date]) -> Iterator[list[_dt.date]]:
    """``due`` in groups of up to ``DAYS_AT_ONCE`` days, each of ``ends`` being the last of its group."""
    days = []
    for day in due:
        days.append(day)
        if day in ends or len(days) == DAYS_AT_ONCE or day == due[-1]:
            yield days
            days = []


def catch_up(inputs: Inputs, store: TableStore, stop_after: _dt.date | None = None) -> _dt.date | None:
    """Bring every snapshot day that isn't finished, up to ``stop_after``, into the tables of ``store``; the last finished day.

    A failed check raises after all checks are logged and before a table is written.
    """
    tables, history = DayTables(store), history_table(store)
    done = tables.last_finished()
    due = sorted(r[0] for r in inputs.snapshots.select("snapshot_date").distinct().collect()
                 if (done is None or r[0] > done) and (stop_after is None or r[0] <= stop_after))
    # A run that stopped before it finished may have left history under its last day; ending there again replaces it.
    left = {r[0] for r in history.rows().select(DAY).distinct().collect() if done is None or r[0] > done}
    for days in batches(due, left):
        before = inputs.history if done is None else history.read(done)
        scd2.check_merge_date(before, days[0])
        sources = daily_sources(inputs, days[0], days[-1])
        versions, _ = scd2.replay_versions(scd2.current_rows(before), sources, [MERGE_KEY], "snapshot_date")
        versions = versions.checkpoint()

        known_films = inputs.film_dim if done is None else tables.read(FILMS, done)
        known_actors = inputs.actor_keys if done is None else tables.read(ACTORS, done)
        latest = first_on_each_day(current_spans(versions, days).where(F.col(FILM_ID).isNotNull()), [FILM_ID], latest_order())
        films = keys_over_loads(latest, known_films.select(FILM_ID, FILM_KEY), FILM_ID, FILM_KEY, HELD_FROM, days, new_film_key_order(),
                                HELD_UNTIL).checkpoint()
        cast = split_members(films, [FILM_KEY, *SPAN], "cast_members", "actor_name").distinct().checkpoint()
        actors = keys_over_loads(joined_up(cast, ["actor_name"]), known_actors, "actor_name", "sk_actor", HELD_FROM, days,
                                 [F.col("actor_name").asc()], HELD_UNTIL).checkpoint()
        listed = actors.select("actor_name", "sk_actor", F.col(HELD_FROM).alias("_from"), F.col(HELD_UNTIL).alias("_until"))
        rows = {
            FILMS: films.select(FILM_ID, *FILM_ATTRIBUTES, FILM_KEY, *SPAN),
            ACTORS: actors.select("actor_name", "sk_actor", *SPAN),
            BRIDGE: (cast.join(listed, "actor_name").where((F.col(HELD_FROM) >= F.col("_from")) & (F.col(HELD_FROM) < F.col("_until")))
                     .select(FILM_KEY, "sk_actor", *SPAN)),
            FACT: films.select(FILM_KEY, date_key("release_date").alias("sk_date"), F.lit(1).cast("int").alias("release_count"), *SPAN),
        }
        keys = {FILMS: [[FILM_KEY], [FILM_ID]], ACTORS: [["sk_actor"], ["actor_name"]], BRIDGE: [[FILM_KEY, "sk_actor"]], FACT: [[FILM_KEY]]}
        quality.run_gate(store, [quality.duplicate_keys(rows[name], key, JOB, "Silver", name, DAY, days) for name in rows for key in keys[name]])
        if done is None:
            history.add(scd2.closed_rows(before), days[0] - ONE_DAY)
        history.add(scd2.history_on(versions, days[-1]), days[-1])
        for name, table in rows.items():
            tables.write(table.withColumn(DAY, F.lit(days[-1])), name)
        tables.finish(days)
        done = days[-1]
    return done


def warehouse_catch_up(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                       stop_after: _dt.date | None = None) -> DataFrame:
    """The warehouse after every snapshot day was brought in: each film with its keys, release day and actors."""
    store = store or work_store(spark, "catch-up")
    day = catch_up(Inputs(spark, data_dir), store, stop_after)
    if day is None:
        raise ValueError("there is no snapshot day to start from")
    tables = DayTables(store)
    actors = tables.read(BRIDGE, day).groupBy(FILM_KEY).agg(F.array_sort(F.collect_set("sk_actor")).alias("actor_keys"))
    return (tables.read(FILMS, day).join(tables.read(FACT, day), FILM_KEY).join(actors, FILM_KEY, "left")
            .select(FILM_ID, "movie_title", FILM_KEY, "sk_date", F.coalesce("actor_keys", F.array().cast("array<long>")).alias("actor_keys")))


def actor_keys_retained_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The actor dimension after one load per snapshot day in which no actor ever leaves it, with when each was listed.

    New names are numbered once for all loads, by the load that first lists them and by name, which gives the numbers that loading day by day would.
    """
    inputs, store = Inputs(spark, data_dir), store or work_store(spark, "actors")
    listed = latest_per_merge_key(inputs.snapshots, extra_keys=["snapshot_date"]).where(F.col(FILM_ID).isNotNull())
    lists = listed.select("snapshot_date", "cast_members").distinct()
    names = split_members(lists, ["snapshot_date"], "cast_members", "actor_name").groupBy("actor_name").agg(
        F.min("snapshot_date").alias("first_listed"), F.max("snapshot_date").alias("last_listed"),
        F.countDistinct("snapshot_date").alias("load_count"))
    every = names.join(inputs.actor_keys, "actor_name", "full").checkpoint()
    new = dense_sequence(every.where("sk_actor is null").drop("sk_actor"), [F.col("first_listed"), F.col("actor_name")], "sk_actor",
                         high_water_value(inputs.actor_keys, "sk_actor"))
    last_load = inputs.snapshots.agg(F.max("snapshot_date")).first()[0]
    actors = every.where("sk_actor is not null").unionByName(new).select(
        "actor_name", "sk_actor", "first_listed", "last_listed", F.coalesce("load_count", F.lit(0)).cast("long").alias("load_count"),
        F.coalesce(F.col("last_listed") == F.lit(last_load).cast("date"), F.lit(False)).alias("is_listed"))
    store.replace(actors, SILVER, ACTORS)
    return store.read(SILVER, ACTORS)
