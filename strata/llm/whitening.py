"""Whitening of vectors by their leading principal components, found by a Jacobi-Davidson method.

The covariance matrix is never formed.  Spark multiplies it with a few directions at a time, as a sum over blocks of
centred vectors, and the small matrices of the search stay on the driver.  Each step takes the best
directions of the space searched so far (Rayleigh-Ritz), keeps those whose residual has reached double precision,
and widens the space by corrections for the others, which an inner MINRES solves for with the same products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

COMPONENTS = 4
BLOCK_ENTRIES = 1 << 20
PARTITION_ENTRIES = 1 << 23
INNER_STEPS = 6
# The searched space is cut back to its best directions beyond so many.
MAX_SPACE = 64


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each sound vector and component.

    ``vectors`` holds (vec_id, embedding, ...).  Each entry c becomes the whole number x = floor(256 * c); every different
    vector of such numbers counts once in the mean and covariance.  Components are numbered from 1 by falling variance.

    * ``n``: the number of different vectors; ``deviation``: the exact sum of (n * x - sum of all x)**2 over a vector's entries, null
      where it passes 64 bits.
    * ``whitened``: the centred vector's coordinate on the component, divided by its standard deviation.
    * ``explained``: the component's share of all variance; ``identity_error``: how far the covariance of the
      whitened vectors is from the identity matrix at most.

    Vectors that are null, or hold a null, NaN or infinite entry, are left out.  Shorter vectors are filled up with zeros.
    Directions without variance are no components, so equal vectors alone, or none, give no rows.  Repeated rows repeat
    their result; a null vec_id stays null; other columns are ignored.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    codes = vectors.where(sound).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 256).cast("long")).alias("x"))
    width = codes.agg(F.max(F.size("x"))).first()[0] or 0
    codes = codes.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x"))))
    fit = FitList(codes.select("x"), width) if width else None
    found, variances = fit.components(components) if width else (np.zeros((0, 0)), np.zeros(0))
    if not len(variances):
        return codes.select("vec_id", *(F.lit(0).cast(kind).alias(name) for name, kind in _OUT[1:])).limit(0)
    scaled = found / np.sqrt(variances)
    shares, error = variances / fit.trace, fit.identity_error(scaled)
    n, sums, mean, k = fit.n, fit.sums, fit.mean, len(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _matrix(batch["x"], width), batch.num_rows
            columns = [batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                       pa.array(np.full(rows * k, n)), pa.array([d for d in _deviations(x, n, sums) for _ in range(k)], pa.int64()),
                       pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(shares, rows)), pa.array(np.full(rows * k, error))]
            yield pa.RecordBatch.from_arrays(columns, [name for name, _ in _OUT])

    kind = codes.schema["vec_id"].dataType.simpleString()
    return codes.mapInArrow(project, ", ".join(f"{name} {given or kind}" for name, given in _OUT))


_OUT = [("vec_id", None), ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
        ("explained", "double"), ("identity_error", "double")]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - sums)**2 over each row, in whole numbers of any length."""
    largest = max(-int(x.min(initial=0)), int(x.max(initial=0)), 1)
    small = largest * max(largest, *map(abs, sums)) * len(sums) < 1 << 63
    x, s = (x, np.array(sums)) if small else (x.astype(object), np.array(sums, object))
    squares, cross = (x * x).sum(axis=1).astype(object), (x @ s).astype(object)
    exact = n * n * squares - 2 * n * cross + sum(v * v for v in sums)
    return [int(v) if v < 1 << 63 else None for v in exact]


class FitList:
    """The different vectors of whole numbers among ``rows`` (x), kept in blocks that are summed over."""

    def __init__(self, rows: DataFrame, width: int):
        self.width = width

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, step := max(1, BLOCK_ENTRIES // width)):
                    block = _matrix(batch["x"].slice(at, step), width).tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

        different = saved(rows.distinct())
        parts = max(rows.sparkSession.sparkContext.defaultParallelism, different.count() * width // PARTITION_ENTRIES)
        self.blocks = saved(different.coalesce(parts).mapInArrow(packed, "block binary"))
        # Halves of 32 bits, so that no sum within a task passes 64 bits.
        low, high, count = np.split(self._summed(lambda x: np.concatenate(
            [(x & 0xFFFFFFFF).sum(axis=0), (x >> 32).sum(axis=0), [len(x)]]), "long"), [width, 2 * width])
        self.n = int(count[0]) if len(count) else 0
        self.sums = [int(a) + (int(b) << 32) for a, b in zip(low, high, strict=True)]
        self.mean = np.array([s / self.n for s in self.sums])
        mean = self.mean
        self.trace = float(self._summed(lambda x: ((x - mean) ** 2).sum(keepdims=True).ravel())[0]) / self.n

    def _summed(self, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """The sum of ``of_block`` over all blocks; every task sends one array of its size."""
        width = self.width

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(of_block(np.frombuffer(b.as_py(), np.int64).reshape(-1, width)) for batch in batches for b in batch["block"])
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

        exact = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
        rows = self.blocks.mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(F.sum(exact).alias("value")).collect()
        return np.array([r["value"] for r in sorted(rows)])

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``directions`` (width, k)."""
        mean, n = self.mean, self.n

        def of_block(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ directions)).ravel()

        return self._summed(of_block).reshape(directions.shape) / n

    def identity_error(self, scaled: np.ndarray) -> float:
        """The largest entry of the covariance of the vectors projected on ``scaled``, less the identity matrix."""
        mean, k = self.mean, scaled.shape[1]

        def of_block(x: np.ndarray) -> np.ndarray:
            seen = np.column_stack([(x - mean) @ scaled, np.ones(len(x))])
            return (seen.T @ seen).ravel()

        moments = self._summed(of_block).reshape(k + 1, k + 1) / self.n
        return float(np.abs(moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k]) - np.eye(k)).max())

    def components(self, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """(directions as columns, variances) of the ``wanted`` largest variances, in falling order."""
        return leading_eigenpairs(self.product, self.width, wanted)


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, given by its ``product`` with directions, by Jacobi-Davidson.

    Pairs are locked from the largest on, each once its residual is down to rounding.  Eigenvalues that are zero to
    double precision are left out.
    """
    wanted = min(wanted, width)
    locked, values = np.zeros((width, 0)), []
    space = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(2 * wanted, width))))[0]
    images = product(space)
    best, waited = np.inf, 0
    while len(values) < wanted:
        ritz, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        space, images, ritz = space @ turn[:, ::-1], images @ turn[:, ::-1], ritz[::-1]
        active = min(wanted - len(values), space.shape[1])
        residuals = images[:, :active] - space[:, :active] * ritz[:active]
        residuals -= locked @ (locked.T @ residuals)
        lengths, largest = np.linalg.norm(residuals, axis=0), max([*values, ritz[0], 0.0])
        # Rounding of the sums keeps some residuals above the limit; they are done when they no longer shrink.
        best, waited = (lengths[0], 0) if lengths[0] < best / 2 else (best, waited + 1)
        complete = space.shape[1] + locked.shape[1] >= width
        if complete or lengths[0] <= width * np.finfo(float).eps * largest or waited > 8 and lengths[0] <= 1e-11 * largest:
            locked, values = np.column_stack([locked, space[:, 0]]), [*values, float(ritz[0])]
            space, images, best, waited = space[:, 1:], images[:, 1:], np.inf, 0
            if space.shape[1] or len(values) == wanted:
                continue
            active = 0
        if space.shape[1] + active > MAX_SPACE:
            space, images = space[:, :2 * wanted], images[:, :2 * wanted]
        known = np.column_stack([locked, space[:, :active]])
        new = _corrections(product, known, ritz[:active], residuals[:, :active]) if active else np.random.default_rng(len(values)).normal(size=(width, 1))
        new = _independent(new, np.column_stack([locked, space]))
        if not new.shape[1]:  # corrections that add nothing but rounding
            new = _independent(np.random.default_rng(waited).normal(size=(width, 1)), np.column_stack([locked, space]))
        space, images = np.column_stack([space, new]), np.column_stack([images, product(new)])
    order = [i for i in np.argsort(values)[::-1] if values[i] > width * np.finfo(float).eps * max(values)]
    return locked[:, order], np.array(values)[order]


def _independent(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions for what ``new`` adds to the orthonormal ``known``."""
    for _ in range(2):
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
        new = new - known @ (known.T @ new)
        new = new[:, np.linalg.norm(new, axis=0) > 1e-8]
    left, sizes, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, sizes > 1e-8]
    return np.linalg.qr(left - known @ (known.T @ left))[0]


def _corrections(product: Callable[[np.ndarray], np.ndarray], known: np.ndarray, ritz: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES for (V - ritz) t = -residual outside ``known``, one column a pair; all columns share each product."""
    def outside(y: np.ndarray) -> np.ndarray:
        return y - known @ (known.T @ y)

    def safe(y: np.ndarray) -> np.ndarray:
        return np.where(np.abs(y) > np.finfo(float).tiny, y, 1.0)

    v = outside(-residuals)
    left = np.linalg.norm(v, axis=0)
    v = v / safe(left)
    solution, v_before, w, w_before = (np.zeros_like(v) for _ in range(4))
    beta, cos, cos_before = np.zeros_like(left), np.ones_like(left), np.ones_like(left)
    sin, sin_before = np.zeros_like(left), np.zeros_like(left)
    for _ in range(INNER_STEPS):
        following = outside(product(v) - v * ritz) - beta * v_before
        alpha = (v * following).sum(axis=0)
        following -= alpha * v
        beta_next = np.linalg.norm(following, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = safe(np.hypot(diagonal, beta_next))
        w, w_before = (v - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w) / length, w
        cos_before, cos, sin_before, sin = cos, diagonal / length, sin, beta_next / length
        solution += cos * left * w
        left = -sin * left
        v_before, v, beta = v, following / safe(beta_next), beta_next
    return solution
