"""Whitening, against plain linear algebra in doubles."""

from __future__ import annotations

import math

import numpy as np
import pytest

from nightlog.llm import exact_spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def whitened(spark, vectors) -> tuple[np.ndarray, list]:
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    got = sorted(whitening.whiten_embeddings(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect(), key=lambda r: r[:2])
    ids = {r.vec_id for r in got}
    return np.array([r.whitened for r in got]).reshape(len(ids) or 1, -1), got


def test_components_match_plain_linear_algebra(spark):
    vectors = (np.random.default_rng(4).normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    odd = [None, [], [math.nan] * 12, [math.inf, *[0.0] * 11], [None, *[0.0] * 11], [1.0, 2.0]]
    got, rows = whitened(spark, [*vectors, *odd])
    x = np.floor(vectors.astype(float) * 1024) + 100_000
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ parts[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert got.shape == (300, 8) and np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.abs(np.cov(got.T, bias=True) - np.eye(8)).max() < 1e-12 and rows[0].identity_error < 1e-12
    assert np.allclose([r.explained for r in rows[:8]], values[::-1][:8] / values.sum(), rtol=1e-12)
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for v in x]
    assert [r.deviation for r in rows[::8]] == exact and {r.n for r in rows} == {300}


def test_equal_variances_and_flat_directions(spark):
    signs = [[a, b, c, a, 0.0] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    got, rows = whitened(spark, signs)
    assert got.shape == (8, 3) and np.abs(got.T @ got / 8 - np.eye(3)).max() < 1e-12
    assert [round(r.explained, 9) for r in rows[:3]] == [0.5, 0.25, 0.25]
    assert whitened(spark, [[1.0, 2.0]] * 3)[1] == [] and whitened(spark, [None])[1] == []


def test_large_entries_are_summed_exactly():
    block = np.array([[2**40, 3], [2**40 + 1, -5]])
    assert whitening.exact_product(block.T, block).tolist() == (block.astype(object).T @ block.astype(object)).tolist()


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_the_polynomial_is_exact(spark, size):
    half = np.random.default_rng(size).integers(-900, 900, (size, size))
    half[:, 0] = 0 if size == 7 else half[:, 0]  # a zero column needs other pivots
    matrix = (half.T @ half).astype(object)
    # The same polynomial from the traces of powers, by Newton's identities.
    powers, sums, expected = matrix, [], [1]
    for k in range(1, size + 1):
        sums.append(int(powers.trace()))
        expected.append(-sum(c * s for c, s in zip(expected, reversed(sums))) // k)
        powers = powers @ matrix
    assert exact_spectrum.characteristic_polynomial(spark, matrix) == expected[::-1]
