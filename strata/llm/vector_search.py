"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a few pivots are computed once.  By the triangle inequality,
two vectors are at least as far apart as their distances to any pivot differ, which bounds their
inner product from above.  Candidates are scored in the order of that bound until it falls
below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved

PIVOTS = 16
PIVOT_SAMPLE = 1_000
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 2_048
_ROW = "vec_id long, codes array<double>, distances array<double>"


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, codes) with codes floor(256 * x) of each component.

    Vectors that are null, or hold a null, NaN or infinite component, are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("codes"))


def _pivots(codes: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, ``PIVOTS`` far-apart rows of a sample of ``PIVOT_SAMPLE`` vectors."""
    sample = codes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    pivots = {}
    for width in {len(r.codes) for r in sample}:
        rows = np.array([r.codes for r in sample if len(r.codes) == width])
        chosen, gap = [0], np.full(len(rows), np.inf)
        while len(chosen) < min(PIVOTS, len(rows)):
            gap = np.minimum(gap, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
            chosen.append(int(gap.argmax()))
        pivots[width] = rows[chosen]
    return pivots


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of each query, ranked from 1.

    Both inputs hold (vec_id, codes), ``codes`` being whole numbers as doubles.  A vector is no partner of the query
    with its own vec_id, nor of vectors of another length; of rows that repeat a vec_id one counts.  Equal scores rank by smaller
    vec_id.  With fewer than ``k`` partners all are returned; empty inputs give no rows.  Scores are exact whole numbers; one
    that passes 64 bits is ranked by its value and given as the end of their range.

    Of equal vectors only the ``k + 1`` smallest ids can be among the best, so the others are
    left out before the search, and a vector with many copies costs no more than another.
    """
    queries, vectors = queries.dropDuplicates(["vec_id"]), vectors.dropDuplicates(["vec_id"])
    pivots = _pivots(vectors)

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = []
            for codes in batch["codes"]:
                row = codes.values.to_numpy()
                distances.append(np.sqrt(((pivots.get(len(row), row[None, :0]) - row) ** 2).sum(axis=1))
                                 if len(row) in pivots else np.zeros(0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(distances, pa.list_(pa.float64()))],
                [*batch.schema.names, "distances"])

    copies = Window.partitionBy("codes").orderBy("vec_id")
    vectors = saved(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                    .drop("copy").mapInArrow(with_distances, _ROW))
    queries = saved(queries.mapInArrow(with_distances, _ROW))
    v_blocks = -(-vectors.count() // CANDIDATE_BLOCK) or 1
    q_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn("width", F.size("codes"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)"))))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        return _search_block(asked, given, k)

    keys = ["width", "vb", "qb"]
    best = (dealt(queries, "qb", q_blocks, "vb", v_blocks).groupBy(*keys)
            .cogroup(dealt(vectors, "vb", v_blocks, "qb", q_blocks).groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1) if len(values.flatten()) else np.zeros((len(values), 0))


def _scores(codes: np.ndarray, q: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact inner products: as doubles, or as whole numbers of any length where doubles are too short."""
    if lengths.max(initial=0) * (q @ q) < 2.0 ** 106:
        return codes @ q
    return np.array([sum(int(a) * int(b) for a, b in zip(row, q, strict=True)) for row in codes], object)


def _search_block(asked: pa.Table, given: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of one block of vectors for each query of one block of queries."""
    found: list[tuple[int, int, int]] = []
    if asked.num_rows and given.num_rows:
        ids, codes, table = given["vec_id"].to_numpy(), _matrix(given, "codes"), _matrix(given, "distances")
        lengths = (codes ** 2).sum(axis=1)
        for query, q, row in zip(asked["vec_id"].to_numpy(), _matrix(asked, "codes"),
                                 _matrix(asked, "distances"), strict=True):
            apart = np.zeros(len(ids))
            for pivot in range(table.shape[1]):
                np.maximum(apart, np.abs(table[:, pivot] - row[pivot]), out=apart)
            # Half a unit covers rounding, as scores are whole numbers; long vectors round by more.
            bound = (q @ q + lengths - apart ** 2) / 2 + 0.5 + 1e-12 * (q @ q + lengths)
            bound[ids == query] = -np.inf
            order = np.argsort(-bound)
            best_scores, best_ids, at, step = np.zeros(0), np.zeros(0, np.int64), 0, 64
            while at < len(order) and bound[order[at]] > -np.inf and (
                    len(best_ids) < k or bound[order[at]] >= best_scores[-1]):
                part = order[at:at + step]
                part = part[bound[part] > -np.inf]
                scores = np.concatenate([best_scores, _scores(codes[part], q, lengths[part])])
                partners = np.concatenate([best_ids, ids[part]])
                top = np.lexsort((partners, -scores))[:k] if scores.dtype == float else \
                    sorted(range(len(scores)), key=lambda i: (-scores[i], partners[i]))[:k]
                best_scores, best_ids = scores[top], partners[top]
                at, step = at + step, step * 4
            found += [(query, i, min(max(int(s), -1 << 63), (1 << 63) - 1)) for i, s in zip(best_ids, best_scores, strict=True)]
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))
