"""Star-schema builders: calendar, entity dimension, fact and the star join."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import calendar_parts, date_key, date_spine, relative_offsets
from strata.operators.keys import assign_keys
from strata.operators.latest import first_per_key
from strata.operators.scd2 import current_rows

CALENDAR_COLUMNS = [
    "date_actual", "sk_date", "year_actual", "month_actual", "day_actual", "quarter_actual",
    "day_of_week", "day_name", "month_name", "month_name_short", "week_of_year", "is_weekend",
    "day_offset", "year_offset", "month_offset", "is_current_day", "is_current_month",
    "is_current_year",
]


def date_dimension(spark: SparkSession, start: _dt.date, end: _dt.date,
                   as_of: _dt.date) -> DataFrame:
    """The 18-column calendar from ``start`` to ``end`` with offsets from ``as_of``.

    Rebuilt on every run, because the offsets move with the run day.
    """
    spine = date_spine(spark, start, end)
    d = F.col("date_actual")
    cols = {"date_actual": d, "sk_date": date_key(d), **calendar_parts(d),
            **relative_offsets(d, as_of)}
    return spine.select(*[cols[c].alias(c) for c in CALENDAR_COLUMNS])


def project_available(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """The wanted columns that exist in ``df``, in wanted order."""
    return df.select(*[c for c in wanted if c in df.columns])


def latest_current_per_entity(history: DataFrame, entity: str, order: Sequence[Column]) -> DataFrame:
    """Current versions with a non-NULL entity id, one per entity: the first by ``order``."""
    live = current_rows(history).where(F.col(entity).isNotNull())
    return first_per_key(live, [entity], order)


def entity_dimension(latest: DataFrame, previous: DataFrame | None, entity: str, key_col: str,
                     attributes: Sequence[str], new_key_order: Sequence[Column]) -> DataFrame:
    """One row per entity with its latest attributes (overwritten, Type 1) and a
    stable surrogate key; entities only in ``previous`` leave the dimension."""
    attrs = project_available(latest, [entity, *attributes])
    keys = assign_keys(latest, previous, entity, key_col, new_key_order).select(entity, key_col)
    return attrs.join(keys, entity, "inner").select(*attrs.columns, key_col)


def fact_rows(latest: DataFrame, dimension: DataFrame, entity: str, key_col: str,
              date_col: str) -> DataFrame:
    """One fact per entity of ``latest``: its surrogate key, the ``yyyymmdd`` key of
    ``date_col`` (computed, not looked up) and a count of one."""
    return (latest.select(entity, date_col)
            .join(dimension.select(entity, key_col), entity, "inner")
            .select(F.col(key_col), date_key(date_col).alias("sk_date"),
                    F.lit(1).cast("int").alias("release_count")))
