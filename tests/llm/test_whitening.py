"""Principal components, compared with a direct decomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.llm import whitening


def symmetric(values: np.ndarray, seed: int = 1) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize(
    "values, count",
    [(np.linspace(1, 0.1, 200), 12), (np.r_[3 * np.ones(4), np.ones(60)], 10), (np.r_[np.ones(3), np.zeros(30)], 8), (np.zeros(9), 3), (np.ones(1), 5), (np.geomspace(1, 1e-9, 30), 30)],
)
def test_eigenpairs_reach_double_precision(values, count):
    matrix = symmetric(values)
    found, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, len(values), count)
    assert np.abs(found - np.sort(values)[::-1][:count]).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_minres_solves_shifted_systems():
    matrix, wanted = symmetric(np.linspace(0, 1, 12)), np.random.default_rng(2).standard_normal((12, 3))
    shifts = np.array([1.5, -0.5, 0.53])
    solved = whitening.minres(lambda block: matrix @ block, shifts, wanted, steps=40, gain=1e-12)
    assert np.abs(matrix @ solved - shifts * solved - wanted).max() < 1e-8


def direct(vectors: list, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Exact deviations, whitened rows, shares of the variance and their numbers, from the whole covariance."""
    x = np.floor(np.array(vectors, np.float64) * 64).astype(np.int64) + 1_000_000
    apart = x * len(x) - x.sum(axis=0)
    values, turn = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    values, turn = values[::-1][:count], turn[:, ::-1][:, :count]
    return (apart**2).sum(axis=1), apart / len(x) @ turn / np.sqrt(values), values / np.trace(np.cov(x, rowvar=False, bias=True)), values


def test_query_equals_a_direct_decomposition(spark, tmp_path):
    dice = np.random.default_rng(7)
    vectors = (dice.standard_normal((400, 40)) * np.geomspace(1, 0.2, 40) + 3).astype(np.float32).tolist()
    odd = [None, [None] * 40, [float("nan")] + [0.0] * 39, [float("inf")] + [0.0] * 39]
    rows = [(i, v, "own") for i, v in enumerate([*vectors, vectors[0], *odd])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    deviation, whitened, explained, _ = direct([*vectors, vectors[0]], 32)
    got = whitening.run_embedding_whitening(spark, str(tmp_path)).toPandas()
    assert len(got) == 401 * 32 and set(got.n) == {401} and got.identity_error.max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * whitened).sum(axis=0))
    assert np.abs(table * signs - whitened).max() < 1e-8
    first = got[got.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == deviation.tolist()
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, explained, rtol=1e-9)


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0], [2.0, 5.0], [3.0, 1.0]], 2), ([[], []], 0)])
def test_few_or_equal_vectors(spark, tmp_path, vectors, components):
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.run_embedding_whitening(spark, str(tmp_path)).count() == components * len(vectors)
