"""Stable surrogate keys.

Known business keys keep their surrogate key; new ones are numbered densely
above the current maximum in a caller-given total order.  The numbering is a
distributed job, not a global ``row_number`` (which would run in one task):

1. range-partition the *new* keys on the order and sort each partition;
2. checkpoint, because range bounds are sampled and must not change between
   counting and numbering;
3. count the rows of each partition (one small number per partition reaches
   the driver) and turn the counts into starting offsets;
4. number each row as offset of its partition + its position in it.

The result does not depend on how the input was split, since the order is
total (it must end in the business key, which is unique).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir


def key_high_water(existing: DataFrame, key_col: str) -> DataFrame:
    """One row, ``max_key``: the largest key in use, 0 for an empty table."""
    return existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("max_key"))


def high_water_value(existing: DataFrame | None, key_col: str) -> int:
    if existing is None:
        return 0
    return int(key_high_water(existing, key_col).first()["max_key"])


def dense_sequence(df: DataFrame, order: Sequence[Column], column: str, after: int = 0,
                   num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``column`` = after + 1, after + 2, ... in ``order``, without gaps.

    Without ``num_partitions`` adaptive execution joins small neighbouring ranges,
    so a few new keys are not spread over thousands of near-empty files.
    """
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    fixed = ranges.sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = {r["pid"]: r["n"] for r in
              fixed.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return fixed.withColumn(column, F.lit(None).cast("long"))
    starts, running = [], 0
    for p in range(max(counts) + 1):
        starts.append(running)
        running += counts.get(p, 0)
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), pid + 1)
    return fixed.withColumn(column, (F.lit(after).cast("long") + start + position + 1).cast("long"))


def assign_keys(incoming: DataFrame, existing: DataFrame | None, business_key: str,
                key_col: str, order: Sequence[Column], keep_retired: bool = False) -> DataFrame:
    """(business_key, key_col, is_new) for every distinct business key of ``incoming``.

    ``existing`` holds (business_key, key_col) from the previous run, or None
    when there is none (keys start at 1).  Matching is exact.  New keys follow
    ``order``, which may use any column of ``incoming`` and must end in the
    business key.  With ``keep_retired`` the existing keys that are no longer
    incoming are kept too, so a retired key is never handed out again.
    """
    if existing is None:
        base = 0
        known = None
    else:
        known = existing.select(business_key, key_col)
        base = high_water_value(known, key_col)
    if known is None:
        fresh = incoming
        kept = None
    else:
        fresh = incoming.join(known, business_key, "left_anti")
        kept = (incoming.select(business_key).distinct()
                .join(known, business_key, "inner")
                .select(business_key, key_col, F.lit(False).alias("is_new")))
    first = F.row_number().over(Window.partitionBy(business_key).orderBy(*order))
    fresh = fresh.withColumn("_first", first).where("_first = 1").drop("_first")
    numbered = (dense_sequence(fresh, order, key_col, after=base)
                .select(business_key, key_col, F.lit(True).alias("is_new")))
    out = numbered if kept is None else kept.unionByName(numbered)
    if keep_retired and known is not None:
        retired = (known.join(incoming.select(business_key), business_key, "left_anti")
                   .select(business_key, key_col, F.lit(False).alias("is_new")))
        out = out.unionByName(retired)
    return out


def attach_keys(rows: DataFrame, existing: DataFrame, business_key: str, key_col: str) -> DataFrame:
    """``rows`` plus the existing ``key_col`` of their business key (NULL matches
    NULL), or NULL when unknown; every row appears exactly once."""
    known = existing.select(F.col(business_key).alias("_bk"), F.col(key_col))
    return (rows.join(known, rows[business_key].eqNullSafe(known["_bk"]), "left")
            .drop("_bk"))


def keys_over_loads(presence: DataFrame, existing: DataFrame, business_key: str, key_col: str, load_col: str,
                    loads: Sequence, order: Sequence[Column], until_col: str | None = None) -> DataFrame:
    """``presence`` with the ``key_col`` that each business key has in each load, as :func:`assign_keys` would give it load by load.

    ``presence`` holds one row per load and business key, ``loads`` all loads in order, and ``existing`` the table before the first.
    With ``until_col`` a row stands for every load from its ``load_col`` up to, but not including, that column's.
    A key stays as long as its business key is in every load.  One that is new, or returns after an absence, gets the next number above the largest key
    of the load before, in ``order`` among the new ones.

    All new keys are numbered in one go, by load and ``order``.  The number that each load starts from depends on which keys
    were left in the load before; that takes one number per pair of loads, which is all the driver sees.
    """
    every = F.array(*(F.lit(load) for load in loads))
    at = F.array_position(every, F.col(load_col))
    to = F.size(F.filter(every, lambda load: load < F.col(until_col))).cast("long") if until_col else at
    by_key = Window.partitionBy(business_key).orderBy("_at")
    reached = F.max("_to").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    rows = presence.withColumns({"_at": at, "_to": to}).withColumn("_begins", F.coalesce(F.col("_at") - reached > 1, F.lit(True)).cast("int"))
    rows = rows.withColumn("_stay", F.sum("_begins").over(by_key)).checkpoint(eager=True)
    ends = rows.groupBy(business_key, "_stay").agg(F.max("_to").alias("_last"))
    stays = (rows.where("_begins = 1").drop(load_col, "_to", "_begins").withColumnRenamed("_at", "_first").join(ends, [business_key, "_stay"])
             .join(existing.select(business_key, F.col(key_col).alias("_known")), business_key, "left")
             .withColumn("_known", F.when(F.col("_first") == 1, F.col("_known"))))
    new = dense_sequence(stays.where("_known is null"), [F.col("_first"), *order], "_number")
    known = stays.where("_known is not null")

    before, total = {}, 0  # how many new keys the earlier loads gave
    for row in sorted(new.groupBy("_first").count().collect()):
        before[row["_first"]], total = total, total + row["count"]
    kept = [(0, r["_last"], r["top"]) for r in known.groupBy("_last").agg(F.max("_known").alias("top")).collect()]
    kept += [(r["_first"], r["_last"], r["top"] - before[r["_first"]])
             for r in new.groupBy("_first", "_last").agg(F.max("_number").alias("top")).collect()]
    base = [0, high_water_value(existing, key_col)]
    for load in range(2, len(loads) + 1):
        base.append(max((base[first] + top for first, last, top in kept if first < load <= last + 1), default=0))
    shift = F.element_at(F.array(*(F.lit(base[i] - before.get(i, 0)).cast("long") for i in range(1, len(base)))), F.col("_first").cast("int"))
    keyed = (known.select(business_key, "_stay", F.col("_known").cast("long").alias(key_col))
             .unionByName(new.select(business_key, "_stay", (F.col("_number") + shift).alias(key_col))))
    return rows.join(keyed, [business_key, "_stay"]).drop("_at", "_to", "_begins", "_stay")
