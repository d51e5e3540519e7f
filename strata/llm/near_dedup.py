"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every distinct shingle set gets a signature of ``COORDINATES`` MinHash values and is posted
under each value.  Two sets with at least ``MATCHES`` equal coordinates must meet under one
of the rarest values of both, so only those are joined.  Sets that meet are first held against the
smallest document under the value; where that leaves several groups under one value, blocks of bounded
size compare what is still apart.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import connected_components, saved, small_side

COORDINATES = 16
# A pair of similarity 0.8 has fewer equal coordinates with a chance of 3 in 100,000.
MATCHES = 6
BLOCK_SHINGLES = 1_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_SEEDS = np.array([xxhash.xxh3_64_intdigest(bytes([k])) | 1 for k in range(2 * COORDINATES)],
                  np.uint64).reshape(2, -1)


class WordHashes(dict):
    """64-bit hashes of words, each computed once; the memory it takes is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words of a UTF-8 text.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text with fewer words gives
    one hash of its whole sequence; one without words gives none.
    """
    words = (text or b"").lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - width + 1
    run = each[:n]
    for j in range(1, width):
        run = (run ^ (run >> np.uint64(29))) * _ODD[0] + each[j:j + n] * _ODD[1]
    return np.unique(run ^ (run >> np.uint64(32)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text, ...).

    Documents are linked when 100 * intersection >= percent * union of their shingle sets;
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks that document.  Null, empty
    and blank texts have no shingles and stand alone.  Repeated rows give
    repeated results; rows that share a doc_id count as one document.  A row without doc_id gets
    a null component unless a copy has one.  Other columns are ignored.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, coordinates = [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = shingle_set(text.as_py(), width, hashes)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                coordinates.append([int(((found ^ a) * b).min().view(np.int64)) for a, b in _SEEDS.T]
                                   if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(coordinates, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "coordinates"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = saved(docs.mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, coordinates array<long>"))
    sets = saved(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"),
             *(F.max(F.col("coordinates")[k]).alias(f"c{k}") for k in range(COORDINATES)))
        .select("set_key", "id", "n",
                F.array(*(f"c{k}" for k in range(COORDINATES))).alias("coordinates")))
    links = _links(docs, sets, width, percent)
    groups = sets.select("set_key", "id").join(
        connected_components(links).withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return sketches.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"))


def _rare_postings(sets: DataFrame) -> DataFrame:
    """(value, id) for the rarest coordinate values of each set, as many as must hold a shared one.

    Values that only one set has sort first and lead nowhere; of the ``total`` others,
    all but the last ``MATCHES - 1`` are kept.
    """
    postings = sets.select("id", F.explode("coordinates").alias("value"))
    common = postings.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    of_set = Window.partitionBy("id")
    return (postings.join(common, "value")
            .withColumn("total", F.count("*").over(of_set))
            .withColumn("place", F.row_number().over(of_set.orderBy("sets", "value")))
            .where(F.col("place") <= F.col("total") - MATCHES + 1).select("value", "id"))


def _links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join all sets that any chain of links joins."""
    postings = saved(_rare_postings(sets))
    lists = postings.groupBy("value").agg(F.count("*").alias("members"), F.min("id").alias("first"))
    lists = lists.where("members > 1")
    stars = (postings.join(lists, "value").where("id != first")
             .select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    wanted = small_side(postings.join(lists, "value", "left_semi").select("id").distinct())

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(t.as_py(), width, hashes).view(np.int64)
                     for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    full = saved(docs.join(wanted, docs.doc_id == wanted.id, "left_semi")
                 .mapInArrow(shingles, "id long, shingles array<long>").dropDuplicates(["id"]))

    signature = sets.groupBy("id").agg(F.first("coordinates").alias("c"))
    alike = F.expr(f"size(filter(zip_with(ca, cb, (x, y) -> x = y), x -> x)) >= {MATCHES}")
    stars = (stars.join(signature.select(F.col("id").alias("a"), F.col("c").alias("ca")), "a")
             .join(signature.select(F.col("id").alias("b"), F.col("c").alias("cb")), "b")
             .where(alike).select("a", "b"))
    shared = F.size(F.array_intersect("sa", "sb"))
    links = saved(
        stars.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
        .where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))

    joined = connected_components(links).withColumnRenamed("node", "id")
    placed = saved(postings.join(lists.where("members > 2"), "value").join(joined, "id", "left")
                   .join(sets.groupBy("id").agg(F.max("n").alias("n")), "id")
                   .select("value", "id", "n", F.coalesce("component", "id").alias("component")))
    apart = (placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
             .where("low < high").select("value", "parts"))
    part, other = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.col("other")
    blocks = (placed.join(apart, "value")
              .withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("value", "id", "component", F.least("part", other).alias("i"),
                      F.greatest("part", other).alias("j")).join(full, "id"))

    def compare(block: pa.Table) -> pa.Table:
        return _block_links(block, percent)

    rest = blocks.groupBy("value", "i", "j").applyInArrow(compare, "a long, b long")
    return links.union(rest)


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """Links that join all components of one block that any link joins, fewer than it has documents.

    A document that has come to the largest group by a link needs no look of its own: those still outside look at it.
    """
    ids, component = (block[c].to_numpy() for c in ("id", "component"))
    lists = block["shingles"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, flat = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    _, group, members = np.unique(component, return_inverse=True, return_counts=True)
    marked = np.zeros(flat.max() + 1, np.int32)
    pairs = []
    for p in range(len(ids)):
        if group[p] == members.argmax():
            continue
        own = flat[starts[p]:starts[p + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[flat], starts[:-1])
        marked[own] = 0
        linked = np.flatnonzero((100 * shared >= percent * (sizes + sizes[p] - shared)) & (group != group[p]))
        joined, one_each = np.unique(group[linked], return_index=True)
        pairs += [(ids[p], ids[q]) for q in linked[one_each]]
        members[group[p]] += members[joined].sum()
        members[joined] = 0
        group[np.isin(group, joined)] = group[p]
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
