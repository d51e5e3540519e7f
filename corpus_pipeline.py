"""From raw documents to shards for training: score, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and returns the documents for the next one, which reads
them back from Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import decontaminated
from strata.llm.mixing import poisson_mix, tempered_rates
from strata.llm.near_dedup import near_duplicates
from strata.llm.quality_model import fit_quality, with_quality
from strata.llm.queries import GOOD_SCORE
from strata.llm.sharding import stratified_shards
from strata.llm.tables import saved, small_side
from strata.session import fresh_work_dir
from strata.sources.tables import read_input


def _beside(docs: DataFrame, added: str, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after a ``stage`` that adds a column ``added``; one of that name among them is kept."""
    held = {c: f"_kept_{i}" for i, c in enumerate(docs.columns) if c.lower() == added}
    done = stage(docs.withColumnsRenamed(held)).drop(added)
    return done.withColumnsRenamed({new: old for old, new in held.items()}).select(*(f"`{c}`" for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches ``GOOD_SCORE``; the model learns from all labels.

    Without labels of both kinds there is nothing to judge by, and all documents stay.
    """
    model = fit_quality(docs, read_input(spark, data_dir, "labels"))
    if not model.fitted:
        return docs
    return _beside(docs, "score", lambda rows: with_quality(rows, model).where(F.col("score") >= GOOD_SCORE))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, once, and rows without doc_id.

    Rows that share a doc_id but not their text are judged each by itself.
    """
    docs = docs.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    ids = docs.where("_row is not null").groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    found = near_duplicates(docs.where("_row is not null").select(F.col("_row").alias("doc_id"), "text"))
    groups = saved(found.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(ids, "_row"))
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    others = small_side(groups.select("_row").join(first, "_row", "left_anti"))
    left = docs.join(others, "_row", "left_anti")
    repeated = small_side(groups.where("rows > 1").select("_row"))
    if not repeated.isEmpty():
        once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        left = left.join(repeated, "_row", "left_anti").unionByName(once)
    return left.drop("_row")


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminated(docs, read_input(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or dropped so that large sources weigh less than their size."""
    return _beside(docs, "copy", lambda rows: poisson_mix(rows, tempered_rates(rows)))


def into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and slot, each shard with the mixture of the whole; columns of these names are replaced."""
    return stratified_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark),
    ("mixture", mix_sources),
    ("shards", into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; the result is read from Parquet."""
    docs, folder = read_input(spark, data_dir, "documents"), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
