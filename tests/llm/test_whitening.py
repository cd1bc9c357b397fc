"""Whitening of vectors against a dense eigendecomposition, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riverbed.llm import whitening


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, whitened STRING")


def test_components_equal_a_dense_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    sound = list(draw.normal(size=(300, 12)) * np.linspace(3, 1, 12) + 5)
    vectors = [*sound, *sound[:40], *[sound[0]] * 200, None, [*sound[1][:11], None], [*sound[1][:11], math.nan],
               [*sound[1][:11], math.inf], [], [1.0, 2.0]]
    docs = table(spark, vectors)
    model = whitening.fit(docs)
    x = np.floor(256 * np.array(sound)).astype(int)
    assert model.n == 300 and model.sums == x.sum(axis=0).tolist()
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(model.axes @ axes[:, ::-1][:, :4]), np.eye(4), atol=1e-11)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12) and model.identity_error < 1e-11
    rows = {r["id"]: r for r in whitening.whiten(docs, model).collect()}
    assert set(rows) == set(range(540))
    white = (x - x.mean(axis=0)) @ (model.axes / np.sqrt(model.variances)[:, None]).T
    for i in (0, 7, 299):
        assert np.allclose(rows[i]["whitened"], white[i], atol=1e-10)
        assert rows[i]["deviation"] == sum((300 * int(c) - s) ** 2 for c, s in zip(x[i], model.sums))
    assert rows[339]["whitened"] == pytest.approx(rows[39]["whitened"])


def test_equal_variances_and_directions_without_any(spark):
    corners = [[a * 4, b * 4, c, 7, 7, a * 4] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    model = whitening.fit(table(spark, corners), 5)
    assert np.allclose(model.variances, [256 ** 2 * 8, 256 ** 2 * 4, 256 ** 2 / 4]) and model.identity_error < 1e-12
    square = whitening.fit(table(spark, np.vstack([np.eye(8), -np.eye(8)])), 4)
    assert np.allclose(square.variances, 256 ** 2 / 8) and np.allclose(square.axes @ square.axes.T, np.eye(4))


def test_repeated_largest_values_are_all_found():
    """Eigenvalues 9, 9, 9, 4 and many small ones: a single start sees one direction of the three."""
    scale = np.array([3, 3, 3, 2, *np.linspace(0.1, 0.001, 96)])
    values, axes = whitening.bidiagonalise(
        lambda p: (float((scale * p) @ (scale * p)), scale * scale * p), 100, 4)
    assert np.allclose(values, [3, 3, 3, 2]) and np.allclose(np.linalg.norm(axes[:, :4], axis=1), 1)


def test_tables_with_nothing_to_learn_from(spark):
    assert whitening.fit(table(spark, [])) is None and whitening.fit(table(spark, [None, []])) is None
    same = table(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit(same)
    assert model.n == 1 and not len(model.variances)
    assert [(r["whitened"], r["deviation"]) for r in whitening.whiten(same, model).collect()] == [([], 0)] * 3


def test_large_deviations_are_exact_or_null():
    model = whitening.Whitening(3, [0, 3], np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[1, 0], [10 ** 9, 1], [2 ** 40, 0]])) == [18, 9 * 10 ** 18, None]


def test_one_row_for_each_vector_and_component(spark, sf001, odd):
    rows = whitening.embedding_components(spark, sf001)
    sums = rows.groupBy("component").agg({"whitened": "avg", "vec_id": "count", "identity_error": "max"}).collect()
    assert sorted(r["component"] for r in sums) == [1, 2, 3, 4]
    for row in sums:
        assert abs(row["avg(whitened)"]) < 1e-6 and row["count(vec_id)"] == 500 and row["max(identity_error)"] < 1e-10
    assert whitening.embedding_components(spark, odd).count() > 0
