"""Whitening against a decomposition of the covariance of small tables."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.llm.whitening import whitened_rows

SCHEMA = "vec_id bigint, embedding array<float>, component string, n string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "own", "own") for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("spread", [np.ones(12), np.logspace(0, -4, 12), np.array([3, 2, 1.0] + [0] * 9)])
def test_components_are_those_of_the_covariance(spark, spread):
    draw = np.random.default_rng(5)
    rows = (draw.normal(size=(400, 12)) * spread) @ (np.linalg.qr(draw.normal(size=(12, 12)))[0] if spread.all() else np.eye(12)) * 20
    vectors = [(i, [float(c) for c in np.float32(r)]) for i, r in enumerate(rows)]
    vectors += [vectors[3], (500, None), (501, [None] + vectors[0][1][1:]), (502, [float("nan")] * 12), (503, [float("inf")] * 12), (504, [])]
    used = vectors[:401]
    x = np.array([np.floor(np.array(v, float) * 1024) + 100000 for _, v in used]).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    k = min(8, int((spread > 0).sum()))

    found = whitened_rows(_table(spark, vectors)).orderBy("component", "vec_id").collect()
    assert len(found) == n * k and {r.component for r in found} == set(range(1, k + 1))
    by_row = sorted(range(n), key=lambda i: used[i][0])
    white = np.array([r.whitened for r in found]).reshape(k, n).T
    expected = (centred @ directions[:, :k] / np.sqrt(values[:k]))[by_row]
    sign = np.sign((white * expected).sum(axis=0))
    assert white * sign == pytest.approx(expected, abs=1e-6)
    assert [r.explained for r in found[::n]] == pytest.approx(values[:k] / values.sum(), rel=1e-9)
    assert {r.vec_id: r.deviation for r in found} == {i: int(((n * v - sums) ** 2).sum()) for (i, _), v in zip(used, x)}
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_tables_without_spread_have_no_components(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0])] * 3):
        found = whitened_rows(_table(spark, vectors))
        assert found.count() == 0 and "identity_error" in found.columns


def test_vectors_of_different_length_are_an_error(spark):
    with pytest.raises(ValueError, match="between 1 and 2"):
        whitened_rows(_table(spark, [(1, [1.0]), (2, [1.0, 2.0])]))
