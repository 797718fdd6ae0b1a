"""Whitening against a plain eigendecomposition, on small rows made up for the test."""

import numpy as np
import pytest

from gamepulse.llm.whitening import fit_whitening, principal_axes


@pytest.mark.parametrize("values", [[4.0, 2.0, 1.0], [3.0, 2.0, 1.0], [5.0, 5.0, 5.0, 1.0], [1.0, 0.0, 0.0], [7.0], [2.0] * 6,
                                    list(np.logspace(0, -9, 40))])
def test_principal_axes(values):
    turned = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    matrix = turned @ np.diag(values) @ turned.T
    for case in ((matrix + matrix.T) / 2, np.diag(values)):
        found, axes = principal_axes(case)
        assert np.allclose(found, values, rtol=0, atol=1e-13 * max(values))
        assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
        assert np.allclose(case @ axes, axes * found, atol=1e-12 * max(values))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    rows = np.floor(rng.standard_normal((60, 5)) * [9, 7, 5, 3, 2]) + 1e6
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [1.0, 2.0], [float("inf")] * 5]
    data = [(i, list(map(float, v)), "x") for i, v in enumerate([*rows, *rows[:30]])] + [(100 + i, v, "y") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(data, "id long, v array<double>, whitened string")
    model = fit_whitening(vectors, "v", 3)
    different = np.unique(rows, axis=0)
    centred = different - different.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(different))
    assert model.count == len(different) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    found = {r.id: r.out for r in model.transform(vectors, "v", "out").collect()}
    assert len(found) == len(data) and all(found[100 + i] is None for i in range(len(odd)))
    expected = (rows - different.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs([found[i] for i in range(60)]), np.abs(expected), atol=1e-8)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [2.0, 3.0])] * 3):
        assert fit_whitening(spark.createDataFrame(rows, "id long, v array<double>"), "v", 4) is None


def test_components_without_variance_are_left_out(spark):
    rows = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(9)], "id long, v array<double>")
    assert len(fit_whitening(rows, "v", 3).variances) == 1
