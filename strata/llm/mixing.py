"""Mixing sources to target weights by Poisson replication.

A source that should give more rows than it has repeats them, one that should give fewer drops some.  Each
document's number of copies is a Poisson draw whose mean is its source's repetition rate; the
draw inverts the distribution at a number hashed from the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import small_side

# A higher rate is drawn in several parts, since the chance of no copy would be too small for a double.
MAX_RATE = 500.0


def tempered_rates(docs: DataFrame, exponent: float = 0.7, source: str = "source") -> DataFrame:
    """(source, rate) for weights proportional to (rows of the source) ** exponent.

    The mixture has as many rows as ``docs`` on average.  An exponent of 1 keeps the
    proportions of the sources, 0 makes them equal.
    """
    sizes = docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.count("*").alias("n"))
    sums = sizes.agg(F.sum("n").alias("rows"), F.sum(F.pow("n", F.lit(exponent))).alias("weights"))
    return sizes.join(F.broadcast(sums)).select(
        "source", (F.pow("n", F.lit(exponent)) / F.col("weights") * F.col("rows") / F.col("n")).alias("rate"))


def target_rates(docs: DataFrame, weights: Mapping[str, float], rows: int,
                 source: str = "source") -> DataFrame:
    """(source, rate) so that a mixture of ``rows`` rows follows ``weights``; other sources get 0."""
    total = sum(weights.values())
    wanted = docs.sparkSession.createDataFrame(
        [(s, rows * w / total) for s, w in weights.items()], "source string, wanted double")
    sizes = docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.count("*").alias("n"))
    return sizes.join(wanted, "source", "left").select(
        "source", F.coalesce(F.col("wanted") / F.col("n"), F.lit(0.0)).alias("rate"))


def poisson_mix(docs: DataFrame, rates: DataFrame, seed: int = 0, source: str = "source",
                key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` as often as its draw says, with ``copy`` from 0, in a random order.

    ``rates`` holds (source, rate); a source without one counts as rate 0 and null is a source of its own.  Rows that agree in ``key`` get the same number of copies.  A column named
    copy is replaced; all others are kept.  An empty table gives an empty one.
    """
    # A sum of Poisson draws is a Poisson draw whose rate is the sum of theirs.
    parts = F.greatest(F.ceil(F.col("rate") / MAX_RATE), F.lit(1)).cast("int")
    # Chances of at most 0, 1, 2, ... copies; past ten deviations none is left.
    k = F.sequence(F.lit(0), F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 10).cast("int"))
    terms = F.transform(k, lambda i: F.struct(i.alias("i"), F.lit(0.0).alias("p")))
    steps = F.aggregate(
        terms, F.struct(F.exp(-F.col("rate")).alias("p"), F.lit(0.0).alias("sum"),
                        F.array().cast("array<double>").alias("chances")),
        lambda acc, t: F.struct((acc["p"] * F.col("rate") / (t["i"] + 1)).alias("p"),
                                (acc["sum"] + acc["p"]).alias("sum"),
                                F.concat(acc["chances"], F.array(acc["sum"] + acc["p"])).alias("chances")))
    tables = small_side(rates.select("source", parts.alias("_parts"), (F.col("rate") / parts).alias("rate")).select(
        F.struct("source").alias("_stratum"), "_parts", steps["chances"].alias("_chances")), 10_000)

    def draw(*of: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << 52)) / float(1 << 52)

    def copies_at(drawn: Column) -> Column:
        return F.size(F.filter("_chances", lambda chance: chance <= drawn))

    others = F.aggregate(F.sequence(F.lit(2), F.col("_parts")), F.lit(0), lambda sum_, part: sum_ + copies_at(draw(F.col("_key"), part)))
    copies = copies_at(F.col("_draw")) + F.when(F.col("_parts") > 1, others).otherwise(0)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    drawn = (docs.select(*columns, F.struct(F.col(f"`{source}`")).alias("_stratum"), F.col(f"`{key}`").alias("_key"), draw(F.col(f"`{key}`")).alias("_draw"))
             .join(tables, "_stratum").select(*columns, copies.alias("_copies")).where("_copies > 0"))
    mixed = drawn.select(*columns, F.explode(F.expr("sequence(0, _copies - 1)")).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col(f"`{key}`"), "copy")
    return (mixed.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
            .drop("_order"))
