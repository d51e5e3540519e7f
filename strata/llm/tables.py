"""Helpers shared by the training-data operators: size-checked broadcasts and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` saved, and marked for broadcast only when it holds at most ``max_rows``.

    Meant for narrow rows (ids, hashes, counts), so that the row count bounds the
    bytes.  Above the bound the caller's join shuffles, and adaptive execution
    splits its skewed partitions.
    """
    df = saved(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_sample(rows: DataFrame, label: str, per_label: int, seed: int = 0) -> DataFrame:
    """(doc_id, label) of at most ``per_label`` rows of each label, chosen by a hash of doc_id.

    Each label is first thinned to about twice the number wanted, so that however many rows there
    are, only that many are ranked.  Null labels and ids are passed over.
    """
    rows = rows.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    sizes = small_side(rows.groupBy(label).agg(F.count("*").alias("_n")), 10_000)
    order = F.xxhash64("doc_id", F.lit(seed))
    share = F.pmod(order, F.lit(1 << 40)) / float(1 << 40)
    place = F.row_number().over(Window.partitionBy(label).orderBy(order, "doc_id"))
    return small_side(rows.join(sizes, label).where(share * F.col("_n") < 2 * per_label)
                      .withColumn("_place", place).where(F.col("_place") <= per_label).select("doc_id", label))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of an undirected graph given as rows (a, b).

    ``component`` is the smallest node that can be reached.  Each round hangs larger
    neighbours, then smaller ones, on a node's smallest neighbour, until every
    node hangs on its component's smallest node.  Only aggregates and joins over edges run;
    one fingerprint per round reaches the driver.  An empty graph gives no rows.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = saved(large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .where("a != b").union(low).distinct())
    roots = edges.groupBy("a").agg(F.min("b").alias("b"))
    return roots.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
