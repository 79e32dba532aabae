"""Whitened embeddings against numpy, and spectra against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from districtflow.llm.spectrum import Spectrum
from districtflow.llm.whitening import whiten


@pytest.mark.parametrize("seed", range(5))
def test_spectrum_equals_the_eigendecomposition_of_the_scatter(seed):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(60, 7)) * rng.integers(0, 3, 7) * 10.0 ** rng.integers(-3, 3, 7) + 1000
    rows[:, 2] = rows[:, 5]
    rows[10:20] = rows[0]
    parts = [Spectrum.empty(7) for _ in range(3)]
    parts[0].add_rows(rows[:30])
    parts[1].add_rows(rows[30:35])
    for row in rows[35:]:
        parts[2].add_rows(row[None])
    parts[1].add_spectrum(parts[2])
    parts[0].add_spectrum(parts[1])
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    found = parts[0]
    assert found.count == 60 and np.allclose(found.mean, rows.mean(axis=0))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(7), atol=1e-12)
    assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-9 * max(1, np.trace(scatter)))


def _expected(vectors):
    x = np.floor(np.array(vectors, float) * 1024).astype(int) + 100000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    return ((n * x - sums) ** 2).sum(axis=1), values[::-1], centred @ directions[:, ::-1] / np.sqrt(values[::-1]), np.trace(covariance)


def test_whitened_values_equal_those_of_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 10)) * np.linspace(0.05, 0.5, 10)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 9, [None] + [0.0] * 9, [float("nan")] + [0.0] * 9, [float("-inf")] + [0.0] * 9]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(40)
    found = whiten(table).toPandas().sort_values(["vec_id", "component"])
    deviation, variances, whitened, total = _expected(vectors)
    assert len(found) == 300 * 8 and set(found.component) == set(range(1, 9)) and set(found.n) == {300}
    assert [int(d) for d in found.deviation[found.component == 1]] == deviation.tolist()
    for component in range(1, 9):
        part = found[found.component == component]
        ours, theirs = part.whitened.to_numpy(), whitened[:, component - 1]
        assert np.allclose(ours * np.sign(ours[0]), theirs * np.sign(theirs[0]), atol=1e-9)
        assert np.allclose(part.explained, variances[component - 1] / total, rtol=1e-9)
    assert found.identity_error.max() < 1e-9


def test_few_equal_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [0.5, 1.0])], schema)).collect()
    assert len(same) == 6 and {(r.whitened, r.deviation, r.n) for r in same} == {(None, 0, 3)}
    huge = whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 0.0]), (3, [0.0, 1.0])], schema)).collect()
    assert len(huge) == 6 and max(r.deviation for r in huge) == (2 * 2 ** 40) ** 2 + 1024 ** 2
