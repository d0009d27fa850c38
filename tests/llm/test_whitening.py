"""Whitening against dense linear algebra, and rank-one updates against full decompositions."""

from __future__ import annotations

import numpy as np
import pytest

from headliner.llm import whitening as W

KIND = "vec_id long, embedding array<float>, label int, whitened string, x string"


@pytest.mark.parametrize("case", ["plain", "repeated", "flat directions", "equal variances"])
def test_updates_equal_a_full_decomposition(case):
    rng = np.random.default_rng(4)
    x = rng.integers(-200, 200, (120, 12))
    if case == "repeated":
        x[::2] = x[0]
    if case == "flat directions":
        x[:, 3:8], x[:, 2] = 5, x[:, 1]
    if case == "equal variances":
        x = np.vstack([np.eye(12, dtype=int) * 7, -np.eye(12, dtype=int) * 7])
    parts = [W.add_vectors(W.NO_VECTORS, p) for p in np.array_split(x, 5)] + [W.NO_VECTORS]
    found = W.NO_VECTORS
    for part in parts:
        found = W.combine_spectra(found, part)
    n, sums, values, vectors = found
    away = x - x.mean(axis=0)
    assert n == len(x) and (sums == x.sum(axis=0)).all()
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-11)
    assert np.allclose(vectors * values @ vectors.T, away.T @ away, atol=1e-9 * values[-1])


def test_every_usable_vector_is_whitened(spark):
    rng = np.random.default_rng(1)
    v = (rng.normal(size=(200, 6)) * [1, 2, 3, 4, 5, 6] / 8).astype(np.float32)
    v[20:60] = v[19]  # one vector holds a fifth of the rows
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [
        (900, None), (901, [float("nan")] * 6), (902, [None] + [1.0] * 5), (903, [float("inf")] * 6), (904, []),
        (905, [1.0]), (3, v[3].tolist())]
    table = spark.createDataFrame([(*r, 0, "a", "b") for r in rows], KIND).repartition(5)
    found = W.whitened_components(table).collect()
    x = np.floor(256 * v.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    away = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(fit))
    assert sorted((r.vec_id, r.component) for r in found) == sorted(
        (i, k) for i in [*range(200), 3] for k in (1, 2, 3, 4))
    signs = {}
    for r in found:
        wanted = (x[r.vec_id] - fit.mean(axis=0)) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, np.sign(wanted * r.whitened))
        assert abs(wanted * sign - r.whitened) < 1e-9
        assert r.n == len(fit) and r.deviation == int(((len(fit) * x[r.vec_id] - fit.sum(axis=0)) ** 2).sum())
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert W.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<float>")
    assert [r.component for r in W.whitened_components(line).collect()] == [1, 1]
