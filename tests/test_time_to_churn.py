"""Models of the time to churn against brute force and known parameters."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.operators.weibull import fit_time_to_event
from churnscope.plans.survival import cox_hazards_of


def _rows(spark, t, event, x):
    rows = [(float(a), int(e), [float(v) for v in xs]) for a, e, xs in zip(t, event, x)]
    return spark.createDataFrame(rows, "t double, event int, x array<double>")


def test_known_parameters_come_back_from_censored_rows(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(6000, 2))
    a, b, k = -4.0, np.array([0.8, -0.5]), 1.4
    ends = (draw.exponential(size=6000) / np.exp(a + x @ b)) ** (1 / k) - 1
    # Where 1 + t would lie below 1, the event is over at once.
    seen = draw.uniform(5, 40, 6000)
    t, event = np.clip(np.minimum(ends, seen), 0, None), ends <= seen
    model = fit_time_to_event(_rows(spark, t, event, x), 2)
    assert 0.2 < event.mean() < 0.9
    assert [model.a, *model.b, model.k] == pytest.approx([a, *b, k], abs=0.12)

    def value(p):
        h = np.exp(p[0] + x @ p[1:3]) * (1 + t) ** p[3]
        return (event * np.log(h * p[3] / (1 + t))).sum() - h.sum() - (p[1:3] ** 2).sum() / 2

    best = np.array([model.a, *model.b, model.k])
    assert all(value(best) > value(best + d) for d in np.concatenate((np.eye(4), -np.eye(4))) * 1e-3)


def test_no_finite_maximum(spark):
    x = [[0.5], [-0.5], [1.0]]
    assert fit_time_to_event(_rows(spark, [1, 2, 3], [0, 0, 0], x), 1) is None
    assert fit_time_to_event(_rows(spark, [1, 3, 3], [0, 1, 1], x), 1) is None
    assert fit_time_to_event(_rows(spark, [1, 2, 3], [1, 0, 0], x), 1) is not None
    assert fit_time_to_event(_rows(spark, [], [], []), 1) is None


def test_hazards_of_rows_that_cover_thirty_days(spark):
    draw = np.random.default_rng(8)
    t = draw.integers(1, 120, 250).astype(float)
    x = draw.normal(size=(250, 2))
    churn = draw.random(250) < 1 / (1 + np.exp(1 - x[:, 0]))
    rows = [(float(a), int(c), float(v), float(w), 3.0) for a, c, (v, w) in zip(t, churn, x)]
    table = spark.createDataFrame(rows, "tiempo_al_evento double, churn bigint, v double, w double, same double")
    found = {r.variable: r for r in cox_hazards_of(table, ["v", "w", "same"], days_covered=30).collect()}
    assert set(found) == {"v", "w"}
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    at_risk = (t[None, :] - 30 < t[:, None]) & (t[:, None] <= t[None, :])

    def value(b):
        return sum(z[i] @ b - np.log(np.exp(z[at_risk[i]] @ b).sum()) for i in np.flatnonzero(churn))

    b = np.array([found["v"].coef, found["w"].coef])
    steps = np.eye(2) * 1e-3
    assert [value(b + s) - value(b - s) for s in steps] == pytest.approx([0, 0], abs=1e-6)
    second = [[(value(b + s + r) - value(b + s - r) - value(b - s + r) + value(b - s - r)) / 4e-6 for r in steps] for s in steps]
    assert [found["v"].error_std, found["w"].error_std] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(-np.array(second)))), rel=1e-3)
