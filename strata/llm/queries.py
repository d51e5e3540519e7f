"""The training-data operators over the stored tables, one function (spark, data_dir) each."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.collocations import collocations
from strata.llm.decontamination import contained_items
from strata.llm.language_id import fit_language, with_language
from strata.llm.licenses import license_summary, scan_notices
from strata.llm.line_dedup import without_recurring_lines
from strata.llm.mixing import poisson_mix, tempered_rates
from strata.llm.near_dedup import near_duplicates
from strata.llm.pseudonyms import pseudonymised
from strata.llm.quality_model import fit_quality, with_quality
from strata.llm.sharding import stratified_shards
from strata.llm.vector_search import quantised, top_inner_products
from strata.llm.whitening import whitened
from strata.sources.tables import read_input

PSEUDONYM_KEY = "spark.strata.pseudonym.key"
GOOD_SCORE = 0.7


def _id_remainder(divisor: int) -> Column:
    """A split of documents that depends on doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector by inner product, among all vectors."""
    vectors = quantised(read_input(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with their places."""
    return license_summary(scan_notices(read_input(spark, data_dir, "documents")))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, over eight shards with the corpus's mixture."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    return stratified_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on runs of four words."""
    return near_duplicates(read_input(spark, data_dir, "documents"), width=4)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers and dates replaced.

    The key comes from the setting ``spark.strata.pseudonym.key``.  Without one a random key is drawn and forgotten, so values stay linked
    within the result, but not with other runs.
    """
    key = (spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex()).encode()
    return pseudonymised(read_input(spark, data_dir, "documents").select("doc_id", "text"), hashlib.blake2b(key).digest())


def tempered_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated or dropped so that large sources weigh less than their size."""
    docs = read_input(spark, data_dir, "documents")
    return poisson_mix(docs, tempered_rates(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learnt from three quarters of the labelled ones."""
    docs, held_out = read_input(spark, data_dir, "documents"), _id_remainder(4) == 2
    labels = read_input(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the shared and total shingles."""
    return contained_items(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))


def recurring_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return without_recurring_lines(read_input(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs, held_out = read_input(spark, data_dir, "documents"), _id_remainder(5) == 0
    network = fit_language(docs.where(~held_out).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's coordinates on the four leading components, each with variance one."""
    return whitened(read_input(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_input(spark, data_dir, "documents"))
