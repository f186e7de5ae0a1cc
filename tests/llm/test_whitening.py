from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.whitening import eigenvectors, fit_whitening, moments, usable_vectors, whiten


@pytest.mark.parametrize("values", [
    np.arange(1.0, 31), np.r_[np.full(10, 3.0), 1, 1 + 1e-13, 5, 5 + 1e-9, 100], np.ones(6), np.zeros(4),
    np.logspace(-6, 6, 20), np.r_[1e-3, np.full(3, 1e3)]])
def test_eigenvectors_are_right_in_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    size = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * size


def test_single_precision_is_corrected():
    rng = np.random.default_rng(2)
    matrix = np.cov(rng.normal(size=(24, 500)))
    wanted = np.linalg.eigh(matrix)[1][:, ::-1]
    found = eigenvectors(matrix)[1]
    assert np.abs(np.abs(np.sum(wanted * found, axis=0)) - 1).max() < 1e-14
    assert np.abs(found * np.sign(np.sum(wanted * found, axis=0)) - wanted).max() < 1e-12


def test_whitened_vectors_match_a_plain_solution(spark):
    rng = np.random.default_rng(3)
    table = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 40) + 1_000_000
    table[:, 5] = 7  # no variance
    frame = spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(table)],
                                  "vec_id long, vector array<double>, whitened string").repartition(4)
    model = fit_whitening(frame, components=4)
    values, directions = np.linalg.eigh(np.cov(table.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert np.allclose(model.explained, values / np.trace(np.cov(table.T, bias=True)), rtol=1e-12)
    wanted = (table - table.mean(axis=0)) @ directions / np.sqrt(values)
    rows = whiten(frame, model).collect()
    found = np.array([r.whitened for r in sorted(rows)])
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert len(fit_whitening(frame, components=32).explained) == 5
    spread = moments(whiten(frame, model), "whitened").covariance
    assert np.abs(spread - np.eye(4)).max() < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0, 3.0]]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, vector array<float>")
    kept = usable_vectors(frame, "vector")
    assert sorted(r.vec_id for r in kept.collect()) == [5, 6]
    model = fit_whitening(kept)  # all vectors are equal
    assert len(model.explained) == 0
    assert [r.whitened for r in whiten(kept, model).collect()] == [[], []]
    assert usable_vectors(frame.where(F.lit(False)), "vector").collect() == []
    assert fit_whitening(frame.limit(0)) is None
