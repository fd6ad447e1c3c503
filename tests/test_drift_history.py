"""Stored summaries, change points and the standing model test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators.change_points import stretches
from churnscope.operators.distribution_summary import largest_difference, summarise
from churnscope.plans import drift_history
from churnscope.sources.catalog import Tables


def _difference(a, b):
    at = np.unique(np.concatenate((a, b)))
    return max(abs(np.searchsorted(np.sort(a), x, "right") / len(a) - np.searchsorted(np.sort(b), x, "right") / len(b)) for x in at)


def test_summaries_give_the_largest_difference(spark):
    draw = np.random.default_rng(4)
    samples = {
        "smooth": draw.normal(size=3000),
        "moved": draw.normal(0.3, 1.2, 2000),
        "few": draw.integers(0, 4, 1500).astype(float),
        "spike": np.where(draw.random(2500) < 0.4, 0.25, draw.normal(size=2500)),
        "one": np.array([0.25]),
        "copies": np.zeros(900),
    }
    rows = [(k, float(v)) for k, values in samples.items() for v in values]
    found = {r.k: r for r in summarise(spark.createDataFrame(rows, "k string, value double"), ["k"], points=200).collect()}
    assert {k: r.n for k, r in found.items()} == {k: len(v) for k, v in samples.items()}
    assert max(len(r.points) for r in found.values()) <= 201
    for a in samples:
        for b in samples:
            got = largest_difference(found[a].points, found[a].n, found[b].points, found[b].n)
            exact = len(np.unique(samples[a])) <= 200 and len(np.unique(samples[b])) <= 200
            assert got == pytest.approx(_difference(samples[a], samples[b]), abs=1e-12 if exact else 0.005)


def _cost(part):
    n = part.sum()
    return -sum(c * math.log(c / n) for c in part.sum(axis=0) if c)


def test_change_points_equal_the_best_of_all_divisions():
    draw = np.random.default_rng(6)
    for size in range(1, 11):
        counts = draw.multinomial(12, [0.5, 0.3, 0.2], size)
        counts[size // 2 :] = draw.multinomial(12, [0.1, 0.2, 0.7], size - size // 2)
        options = []
        for mask in range(1 << (size - 1)):
            starts = [0, *[i + 1 for i in range(size - 1) if mask >> i & 1]]
            total = sum(_cost(counts[a:b]) + 3.0 for a, b in zip(starts, [*starts[1:], size]))
            options.append((round(total, 9), len(starts), starts))
        assert stretches(counts, 3.0) == min(options)[2]
    assert stretches(np.zeros((0, 3)), 1.0) == []
    assert stretches(np.array([[5, 0], [5, 0], [0, 5], [0, 5]]), 0.0) == [0, 2]


def test_a_planted_shift_is_dated(spark):
    draw = np.random.default_rng(9)
    day = dt.datetime(2026, 1, 1)
    rows = [(i, day + dt.timedelta(days=i % 40, hours=i % 24), float(draw.beta(2, 5 if i % 40 < 17 else 2))) for i in range(8000)]
    odd = [(9000, day, None), (9001, day, float("nan")), (9002, day, 1.5)]
    table = spark.createDataFrame(rows + rows[:500] + odd, "score_id bigint, scored_at timestamp_ntz, score double")
    first, second = sorted(drift_history.shifts_of(table).collect())
    assert (first.desde, first.hasta, second.desde, second.hasta) == tuple(dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in (0, 16, 17, 39))
    assert first.psi is None and first.etiqueta is None and second.psi > 0.2 and second.etiqueta == "Reentrenar"
    assert first.n + second.n == 8000 and second.score_medio == pytest.approx(np.mean([s for i, _, s in rows if i % 40 >= 17]))
    assert drift_history.shifts_of(table.limit(0)).count() == 0


def test_equal_models_are_seldom_promoted(spark):
    draw = np.random.default_rng(11)
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(48)]
    promoted = 0
    for _ in range(400):
        e = draw.uniform(1e-5, 1e-3, len(months))
        i, s = (1 / e).cumsum(), (draw.normal(0, np.sqrt(e)) / e).cumsum()
        t = drift_history.EXPECTED_VARIANCE
        promoted += ((s**2 * t / (2 + 2 * i * t) - np.log(1 + i * t) / 2 >= math.log(20)) & (s < 0)).any()
    assert promoted <= 20
    e = np.array([2e-4, 0.0, 1e-4, 3e-4, 1e-4])
    d = np.array([-0.01, 0.0, -0.06, 0.2, 0.2])
    rows = [(m, 100, None if m == months[1] else float(x), None if m == months[1] else float(v)) for m, x, v in zip(months, d, e)]
    found = sorted(drift_history.sequential_test(spark.createDataFrame(rows, "periodo date, n bigint, auc_diff double, e double")).collect())
    i = s = 0.0
    decided = False
    for r, x, v in zip(found, d, e):
        i, s = (i + 1 / v, s + x / v) if v else (i, s)
        expected = s * s * 0.0004 / (2 + 2 * i * 0.0004) - math.log(1 + i * 0.0004) / 2
        decided |= expected >= math.log(20) and s < 0
        assert r.ln_evidencia == pytest.approx(expected) and r.decision == (drift_history.PROMOTE if decided else drift_history.KEEP)
    assert decided and found[0].decision == drift_history.KEEP


def test_new_months_leave_stored_ones_alone(spark, small_dir, tmp_path, monkeypatch):
    months = drift_history.snapshot_months(Tables(spark, small_dir))
    monkeypatch.setattr(drift_history, "snapshot_months", lambda tables: months[:2])
    store = str(tmp_path / "summaries")
    before = drift_history.drift_between_months(spark, small_dir, store).collect()
    read = []
    summary = drift_history._month_summary
    monkeypatch.setattr(drift_history, "_month_summary", lambda tables, month: read.append(month) or summary(tables, month))
    monkeypatch.setattr(drift_history, "snapshot_months", lambda tables: months[:3])
    after = drift_history.drift_between_months(spark, small_dir, store)
    assert read == [months[2]] and len(before) == 29 and after.count() == 3 * 29
    assert set(before) == set(after.where(F.col("periodo_b") == months[1]).collect())


def test_scores_of_a_month_are_read_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda y: read.add(1) or y, "int").asNondeterministic()
    rows = spark.createDataFrame([(f"a{i}", i % 2, i / 10, i * 3 % 10 / 10) for i in range(10)], "cliente_id string, y int, s_champ double, s_chall double")
    monkeypatch.setattr(drift_history, "paired_rows", lambda tables, month: rows.withColumn("y", seen("y")))
    found = drift_history._month_evidence(None, dt.date(2026, 1, 1)).first()
    assert found["n"] == 10 and read.value == 10
