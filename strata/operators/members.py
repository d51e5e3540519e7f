"""Multi-valued attributes as member dimensions and bridge tables.

A joined list column (``"A, B, C"``) is split into one row per item with
:func:`strata.functions.lists.split_items`; the distinct items form a member
dimension with stable keys, and the (entity key, member key) pairs form a
bridge.  ``explode`` is a narrow operator; the only shuffles are the
distinct, which aggregates before the exchange, and the key join, where a very common name makes
a large partition that adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.lists import split_items
from strata.operators.keys import assign_keys


def split_members(df: DataFrame, carry: Sequence[str], list_col: str, item_col: str,
                  position_col: str | None = None) -> DataFrame:
    """One row per kept item of ``list_col``; ``position_col`` numbers items from 1."""
    items = split_items(list_col)
    base = df.where(F.col(list_col).isNotNull())
    if position_col:
        return (base.select(*carry, F.posexplode(items).alias("_pos", item_col))
                .select(*carry, (F.col("_pos") + 1).cast("int").alias(position_col), item_col))
    return base.select(*carry, F.explode(items).alias(item_col))


def member_dimension(entities: DataFrame, list_col: str, name_col: str, key_col: str,
                     previous: DataFrame | None = None, keep_retired: bool = False,
                     with_listed_flag: bool = False) -> DataFrame:
    """Distinct list items with surrogate keys: known names keep theirs, new names
    are numbered above the previous maximum in ascending code-point order."""
    names = split_members(entities, [], list_col, name_col).distinct()
    keyed = assign_keys(names, previous, name_col, key_col, [F.col(name_col).asc()],
                        keep_retired=keep_retired)
    if with_listed_flag:
        listed = names.select(name_col, F.lit(True).alias("is_listed"))
        return (keyed.join(listed, name_col, "left")
                .select(name_col, key_col, F.coalesce("is_listed", F.lit(False)).alias("is_listed")))
    return keyed.select(name_col, key_col)


def bridge(entities: DataFrame, entity_key: str, list_col: str, members: DataFrame,
           name_col: str, member_key: str) -> DataFrame:
    """Distinct (entity key, member key) pairs; items without a member key drop out."""
    items = split_members(entities, [entity_key], list_col, name_col)
    return (items.join(members.select(name_col, member_key), name_col, "inner")
            .select(entity_key, member_key).distinct())
