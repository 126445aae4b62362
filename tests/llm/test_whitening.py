"""Whitened embeddings against a direct eigendecomposition."""

import numpy as np
import pytest

from roadpulse.llm.whitening import count_below, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5, 5, 1, 0, 0]), np.ones((4, 4)), np.diag([1.0, 1 + 1e-12, 0.5]), np.zeros((3, 3)), np.array([[2.0]]),
    np.cov(np.random.default_rng(1).standard_normal((30, 90))), np.diag(10.0 ** -np.arange(10))])
def test_components_of_hard_and_plain_matrices(matrix):
    values, vectors = leading_components(matrix, 6)
    want = np.linalg.eigvalsh(matrix)[::-1][:6]
    want = want[want > 1e-12 * max(want.max(), 1e-300)]
    np.testing.assert_allclose(values, want, rtol=1e-12)
    np.testing.assert_allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-13)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)


def test_inertia_counts():
    matrix = np.cov(np.random.default_rng(2).standard_normal((8, 20)))
    values = np.linalg.eigvalsh(matrix)
    assert [count_below(matrix, v) for v in (values[1:] + values[:-1]) / 2] == list(range(1, 8))


def test_whitened_rows_equal_a_direct_computation(spark):
    pick = np.random.default_rng(3)
    vectors = (pick.standard_normal((200, 6)) * [9, 5, 3, 2, 1, 1] + 4).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(500 + i, vectors[0].tolist(), "x") for i in range(300)]
    odd = [(None, vectors[1].tolist(), None), (900, None, "x"), (901, [], "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"),
           (903, [float("nan")] * 6, "x"), (904, [float("inf")] * 6, "x"), (905, [1.0, 2.0], "x")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), 3).toPandas()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = np.abs((x - mean) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    assert len(got) == 3 * 501 and set(got.n) == {n} and got.vec_id.isna().sum() == 3
    by_id = got.set_index(["vec_id", "component"]).whitened.abs()
    np.testing.assert_allclose(by_id.loc[[(i, c) for i in range(200) for c in (1, 2, 3)]].to_numpy().reshape(-1, 3), want, atol=1e-8)
    np.testing.assert_allclose(by_id.loc[[(799, c) for c in (1, 2, 3)]], want[0], atol=1e-8)
    assert set(got[got.vec_id == 5].deviation) == {int(((n * x[5] - fit.sum(axis=0)) ** 2).sum())}
    np.testing.assert_allclose(sorted(set(got.explained)), sorted(values[::-1][:3] / values.sum()))
    assert got.identity_error.max() < 1e-12


def test_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert whiten(same).collect() == [] and whiten(same.limit(0)).collect() == []
    assert whiten(same).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_distances_beyond_64_bits_are_null(spark):
    rows = [(i, [float(i % 2) * 3e9, float(i)], "x") for i in range(40)]
    assert {r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
