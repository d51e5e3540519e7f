"""Whitened vectors against the eigenvectors that numpy finds, over made-up vectors."""

from __future__ import annotations

import numpy as np

from strata.llm.whitening import leading_eigenpairs, whitened

ROW = "vec_id long, embedding array<double>, component string, n string, x string"


def vectors(spark, rows):
    """Vectors with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "a", "b", "c") for i, v in rows], ROW)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    plain = (rng.normal(size=(80, 7)) * np.arange(1, 8)).tolist()
    rows = [*enumerate(plain), *((100 + i, plain[0]) for i in range(40)), (3, plain[3]), (None, plain[5])]
    odd = [(200, None), (201, [None] * 7), (202, [float("nan")] * 7), (203, [float("inf")] * 7)]
    got = whitened(vectors(spark, rows + odd)).collect()

    different = np.unique(np.floor(256 * np.array(plain)).astype(int), axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = different - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want = {}
    for i, v in rows:
        x = np.floor(256 * np.array(v)).astype(int)
        for k in range(4):
            want.setdefault((i, k + 1), []).append((int(((n * x - sums) ** 2).sum()), (x - sums / n) @ directions[:, k] / values[k] ** 0.5))
    assert len(got) == 4 * len(rows)
    signs = {k: np.sign(next(r.whitened for r in got if (r.vec_id, r.component) == (0, k)) * want[0, k][0][1]) for k in range(1, 5)}
    for r in got:
        deviation, coordinate = want[r.vec_id, r.component][0]
        assert (r.n, r.deviation) == (n, deviation) and abs(r.whitened * signs[r.component] - coordinate) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-12


def test_few_or_equal_vectors(spark):
    assert whitened(vectors(spark, [])).count() == 0
    assert whitened(vectors(spark, [(1, [])])).count() == 0
    assert whitened(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whitened(vectors(spark, [(1, [1.0]), (2, [3.0, 0.0]), (3, [])])).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, round(r.explained, 12)) for r in line] == [
        (1, 1, 3, 256 ** 2, 1.0), (2, 1, 3, (5 * 256) ** 2, 1.0), (3, 1, 3, (4 * 256) ** 2, 1.0)]


def test_deviations_beyond_64_bits_are_null(spark):
    far = whitened(vectors(spark, [(1, [1e9]), (2, [-1e9]), (3, [0.0])])).orderBy("vec_id").collect()
    assert [r.deviation for r in far] == [None, None, 0]


def test_close_eigenvalues():
    rng = np.random.default_rng(7)
    turn = np.linalg.qr(rng.normal(size=(90, 90)))[0]
    matrix = (turn * np.concatenate([[9, 9, 9 - 1e-6, 5], np.linspace(4.9, 0, 86)])) @ turn.T
    directions, values = leading_eigenpairs(lambda q: matrix @ q, 90, 4)
    assert np.allclose(values, [9, 9, 9 - 1e-6, 5], rtol=1e-13)
    assert np.abs(matrix @ directions - directions * values).max() < 1e-11
