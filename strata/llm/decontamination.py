"""Benchmark items inside documents, by a MinHash containment search.

The shingle that has an item's smallest hash is in a document with a chance equal to the share
of the item that the document holds, whatever the document's length.  Each item is thus posted under
the shingles with its smallest values of many hash functions, more for larger items, and documents
that hold enough of them are checked shingle by shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved, small_side

WIDTH = 5
# Hash functions per class of item size (at most so many shingles) and the hits that make a candidate: at 0.8 of
# the item, fewer hits have a chance below 1 in 10,000.
SIZE_CLASSES = ((16, 16, 6), (64, 24, 11), (1 << 40, 32, 16))


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, width: int = WIDTH) -> Column:
    """Distinct hashes of the runs of ``width`` words; a shorter text is one run, no words none."""
    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - width + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, width))))

    # One pass over a one-element array names the words, so that they are split once.
    each = F.transform(F.array(words_of(text)), lambda w: F.when(F.size(w) > 0, runs(w)))
    return F.coalesce(F.element_at(each, 1), F.array().cast("array<bigint>"))


def _holders(docs: DataFrame, items: DataFrame, words: int) -> DataFrame:
    """The documents that hold items of so many words each, as one run."""
    runs = small_side(items.where("item_id is not null").select("item_id", F.explode(shingles(F.col("text"), words)).alias("run")).distinct())
    held = docs.where("doc_id is not null").select("doc_id", F.explode(shingles(F.col("text"), words)).alias("run"))
    return held.join(runs, "run").select("doc_id", "item_id", F.lit(1).alias("n_item"), F.lit(1).alias("n_shared"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80, width: int = WIDTH) -> DataFrame:
    """(doc_id, item_id, n_item, n_shared) where a document holds ``percent`` of an item's shingles.

    Items are (item_id, text, ...), documents (doc_id, text, ...); other columns are ignored.  Null
    or wordless texts match nothing; an item shorter than ``width`` words is found wherever its words stand together.  Rows without an id are passed over; rows that share an id count as one text each,
    and give one result.  Empty tables give no rows.
    """
    size = F.size(words_of(F.col("text")))
    short = [r[0] for r in items.select(size.alias("n")).where(F.col("n").between(1, width - 1)).distinct().collect()]
    found = [_holders(docs, items.where(size == n), n) for n in short]
    items = saved(items.where("item_id is not null").where(size >= width).select("item_id", shingles(F.col("text"), width).alias("item"))
                  .withColumn("n_item", F.size("item")).where("n_item > 0"))
    functions, needed = F.lit(None), F.lit(None)
    for size, count, hits in reversed(SIZE_CLASSES):
        functions = F.when(F.col("n_item") <= size, count).otherwise(functions)
        needed = F.when(F.col("n_item") <= size, hits).otherwise(needed)
    smallest = F.transform(F.sequence(F.lit(1), functions), lambda k: F.array_min(F.transform(
        "item", lambda s: F.struct(F.xxhash64(s, k).alias("h"), s.alias("s"))))["s"])
    samples = small_side(items.select("item_id", needed.alias("needed"), F.explode(smallest).alias("shingle"))
                         .groupBy("item_id", "needed", "shingle").agg(F.count("*").alias("hits")))
    held = docs.where("doc_id is not null").select("doc_id", F.explode(shingles(F.col("text"), width)).alias("shingle"))
    candidates = saved(held.join(samples, "shingle").groupBy("doc_id", "item_id", "needed")
                       .agg(F.sum("hits").alias("hits")).where("hits >= needed").select("doc_id", "item_id"))
    texts = docs.join(small_side(candidates.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", shingles(F.col("text"), width).alias("held"))
    shared = F.size(F.array_intersect("held", "item")).alias("n_shared")
    long = (candidates.join(texts, "doc_id").join(items, "item_id").select("doc_id", "item_id", "n_item", shared)
            .where(100 * F.col("n_shared") >= percent * F.col("n_item")))
    return (reduce(DataFrame.unionByName, found, long)
            .groupBy("doc_id", "item_id").agg(F.max("n_item").alias("n_item"), F.max("n_shared").alias("n_shared")))


def decontaminated(docs: DataFrame, items: DataFrame, percent: int = 80, width: int = WIDTH) -> DataFrame:
    """``docs`` without the documents that hold an item; rows without doc_id stay."""
    found = small_side(contained_items(docs, items, percent, width).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
