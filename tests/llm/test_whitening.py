"""Embedding whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from mgtables.llm import embedding_whitening as whitening


@pytest.mark.parametrize("values", [
    [9, 5, 4.999, 3, 1, 0.5], [3, 3, 3, 2, 2, 1, 1, 0, 0], [1] * 8, [1e8, 1, 1, 1e-3, 0, 0], [0, 0, 0], [2], np.exp(np.random.default_rng(0).standard_normal(40)),
])
def test_eigenpairs_in_order(values):
    values = np.sort(np.array(values, float))[::-1]
    q, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 6)
    assert np.allclose(found, values[values > 0][:6], rtol=1e-6)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values.max(), 1e-9))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_inertia_counts():
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 9, 30):
        matrix = rng.standard_normal((size, size))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in (*rng.standard_normal(9), 0.0):
            assert whitening.count_above(matrix, shift) == (values > shift).sum()
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def whitened(spark, rows, **settings):
    frame = spark.createDataFrame(rows, "vec_id long, v array<float>, n string")
    lines = whitening.whitened_components(frame, "v", whitening.WhiteningSettings(**settings))
    return lines.select("row.vec_id", "row.n", "component", lines["n"].alias("count"), "deviation", "whitened", "explained", "identity_error").collect()


def test_whitened_rows_equal_dense_result(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((400, 7)) @ rng.standard_normal((7, 7))).astype("float32")
    odd = [(900, None, "a"), (901, [], "b"), (902, [1.0] * 6 + [None], "c"), (903, [1.0] * 6 + [float("nan")], "d"), (904, [float("inf")] * 7, "e"), (905, [1.0], "f")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), "x")] + odd
    got = whitened(spark, rows, components=4)
    used = np.vstack([vectors, vectors[5:6]]).astype("float64")
    x = np.floor(64 * used).astype("int64") + 1_000_000
    n, apart = len(x), x - x.mean(0)
    values, q = np.linalg.eigh(apart.T @ apart / n)
    want = (apart @ q / np.sqrt(values))[:, ::-1][:, :4]
    assert len(got) == 4 * n and {r["count"] for r in got} == {n}
    for k in range(4):
        found = np.array([r.whitened for r in sorted((r for r in got if r.component == k + 1 and r.vec_id != 5), key=lambda r: r.vec_id)])
        plain = np.delete(want[:, k], [5, n - 1])
        assert min(abs(found - plain).max(), abs(found + plain).max()) < 1e-9
    exact = ((n * x - x.sum(0)) ** 2).sum(1)
    assert {(r.vec_id, r.deviation) for r in got} == {(i if i < 400 else 5, int(d)) for i, d in enumerate(exact)}
    assert got[0].identity_error < 1e-9
    assert {round(r.explained, 12) for r in got} == {round(v / values.sum(), 12) for v in values[::-1][:4]}


def test_no_usable_rows_or_no_variance(spark):
    assert whitened(spark, [(1, None, "a")]) == []
    assert whitened(spark, [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], None)]) == []
