"""Shards that each match the whole corpus's mixture of sources.

Rows are ranked within their source in a seeded random order.  Sorted by rank / size of the source, the sources
interleave in proportion, and equal cuts of that order give the shards.  Both ranks are counted in
buckets, so that no source and no shard has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000


def stratified_shards(docs: DataFrame, shards: int = 8, seed: int = 0, source: str = "source",
                      key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within its shard).

    Shards differ by one row at most, and each holds each source in proportion to within a row or two.  Null is a source
    of its own.  The order depends on ``key`` and ``seed``; rows that agree in ``key`` may
    change places.  All rows and columns are kept, repeated ones too; columns named shard or slot are
    replaced.  An empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.count()
    buckets = rows // BUCKET_ROWS + 16
    own = F.struct(F.col(f"`{source}`")).alias("_stratum")
    order = F.xxhash64(F.lit(seed), F.col(f"`{key}`"))
    dealt = docs.select("*", own, order.alias("_order"), F.pmod(order, F.lit(buckets)).alias("_bucket"))

    before = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("_stratum", "_bucket").agg(F.count("*").alias("_n")).select(
        "_stratum", "_bucket", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_stratum")).alias("_size"))
    in_bucket = Window.partitionBy("_stratum", "_bucket").orderBy("_order", f"`{key}`")
    rank = F.col("_before") + F.row_number().over(in_bucket)

    # The middle of a row's place in its source, as a share of the source, times the buckets.
    def bucket_of(rank, size):
        return F.floor((2 * rank - 1) * buckets / (2 * size)).cast("long")

    ranked = dealt.join(counts.drop("_n"), ["_stratum", "_bucket"]).withColumn("_rank", rank).withColumn(
        "_part", bucket_of(F.col("_rank"), F.col("_size")))
    # A bucket's ranks follow from its count, so the parts' row counts need no ranked rows.
    parts = (counts.select("_size", F.explode(F.expr("sequence(_before + 1, _before + _n)")).alias("_rank"))
             .groupBy(bucket_of(F.col("_rank"), F.col("_size")).alias("_part")).agg(F.count("*").alias("_n")))
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))

    in_part = Window.partitionBy("_part").orderBy(
        (2 * F.col("_rank") - 1) / F.col("_size"), "_order", f"`{key}`")
    place = (F.col("_offset") + F.row_number().over(in_part) - 1).alias("_place")
    placed = ranked.join(offsets, "_part").select(*(f"`{c}`" for c in docs.columns), place)
    shard = F.expr(f"(_place * {shards}) div {max(rows, 1)}")
    first = F.expr(f"(shard * {max(rows, 1)} + {shards} - 1) div {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - first)
            .drop("_place"))
