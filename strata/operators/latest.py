"""Keeping one row per key: the newest version, by a total order.

The plan is skew-safe because it reduces rows *before* the shuffle:
``row_number() == 1`` over the key, which the optimizer turns into a window
group limit that runs partially before the exchange: each map task keeps
one row per key, so a key holding a third of the rows still ships at most
one row per map task.  (A ``max`` over a struct gives the same answer but
needs a sort-based aggregate; measured slower.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     carry: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` compared left to right,
    NULL lowest.  ``carry`` columns ride along (default: every other column);
    the greatest row by ``order + carry`` wins, so ties on ``order`` are broken
    by the carried columns too and the pick is deterministic.
    """
    keys = list(keys)
    carry = [c for c in (carry if carry is not None else df.columns)
             if c not in keys and c not in order]
    ranking = [F.col(c).desc_nulls_last() for c in list(order) + carry]
    return first_per_key(df, keys, ranking)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (which should end in a
    unique column so the pick is deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
