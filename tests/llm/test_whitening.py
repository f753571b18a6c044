"""Whitening against numpy's decomposition of all vectors at once."""

from __future__ import annotations

import numpy as np

from blotter.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, deviation string, whitened string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def check(spark, vectors: list, kept: list[int]):
    found = whitening.whitening_report(rows_of(spark, vectors)).toPandas()
    x = np.floor(1024 * np.array([vectors[i] for i in kept], np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    _, deviation, axes = np.linalg.svd(x - sums / n, full_matrices=False)
    variances = deviation ** 2 / n
    real = variances > variances[0] * 1e-12
    want = ((x - sums / n) @ axes[real].T / np.sqrt(variances[real]))[:, :8]
    got = found.pivot(index="vec_id", columns="component", values="whitened")
    assert got.index.tolist() == kept and got.columns.tolist() == list(range(1, want.shape[1] + 1))
    got = got.to_numpy()
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-6
    first = found[found.component == 1].set_index("vec_id")
    assert first.deviation.loc[kept].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert set(found.n) == {n} and found.identity_error.max() < 1e-8
    shares = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, (variances / variances.sum())[:want.shape[1]], rtol=1e-6)


def test_whitening_equals_a_direct_decomposition(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(300, 12)) * np.linspace(3, 0.01, 12)).tolist()
    vectors[3], vectors[4][2], vectors[5][0], vectors[6][1] = None, None, float("nan"), float("inf")
    vectors[7], vectors[8], vectors[10] = [], [1.0, 2.0], vectors[9]
    check(spark, vectors, [i for i in range(300) if i not in (3, 4, 5, 6, 7, 8)])


def test_directions_without_variance_give_no_component(spark):
    """Three of five dimensions vary, one of them with another: rank two."""
    random = np.random.default_rng(6)
    vectors = [[a, 0.5, b, 2 * a, -1.0] for a, b in (random.integers(-50, 50, (200, 2)) / 64).tolist()]
    check(spark, vectors, list(range(200)))


def test_tables_without_a_component(spark):
    assert whitening.whitening_report(rows_of(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitening_report(rows_of(spark, [None, [], [float("nan")]])).count() == 0
    assert whitening.whitening_report(rows_of(spark, [[1.0]]).where("false")).count() == 0


def test_deviations_stay_exact_beyond_long():
    x = np.array([[1 << 41, 5], [-(1 << 41), 7]])
    off = whitening.deviations(x, 1 << 30, [11, 12])
    assert off.tolist() == [[(1 << 71) - 11, (5 << 30) - 12], [-(1 << 71) - 11, (7 << 30) - 12]]
    assert whitening._squares(off) == [None, None]
