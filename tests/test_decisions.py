"""Uplift evidence, campaign budgets and score explanations against brute force
on small tables."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from churnscope.plans import uplift


def _avoided(rows):
    t, c = [y for a, y in rows if a == "tratamiento"], [y for a, y in rows if a == "control"]
    return sum(c) * len(t) / len(c) - sum(t) if t and c else 0.0


def _accounts(spark, uplifts, arms, y):
    rows = [(f"c{i:04}", float(u), a, int(v)) for i, (u, a, v) in enumerate(zip(uplifts, arms, y))]
    return rows, spark.createDataFrame(rows, "cliente_id string, uplift double, arm string, y bigint")


def test_observed_uplift_and_its_band(spark):
    draw = np.random.default_rng(2)
    arms = draw.choice(["tratamiento", "control"], 437)
    effect = draw.random(437).round(1)  # ties
    y = draw.random(437) < np.where(arms == "control", effect, 0.1)
    rows, table = _accounts(spark, effect, arms, y)
    found = sorted(uplift.observed_uplift_of(table).collect())
    order = [(a, v) for _, _, a, v in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert [r.pct for r in found] == list(range(101))
    assert [r.k for r in found] == [p * 437 // 100 for p in range(101)]
    assert [r.evitados for r in found] == pytest.approx([_avoided(order[: r.k]) for r in found])
    last = found[-1]
    assert last.evitados == last.azar == last.banda_baja == last.banda_alta
    assert sum(r.evitados > r.banda_alta for r in found) > 60
    shuffled = [[_avoided([order[i] for i in draw.permutation(437)[:218]])] for _ in range(2000)]
    below = np.mean(np.array(shuffled) < found[50].banda_baja), np.mean(np.array(shuffled) > found[50].banda_alta)
    assert 0.005 < below[0] < 0.055 and 0.005 < below[1] < 0.055

    # Uplift without meaning stays inside the band.
    _, noise = _accounts(spark, draw.random(437), arms, y)
    assert sum(not r.banda_baja <= r.evitados <= r.banda_alta for r in uplift.observed_uplift_of(noise).collect()) < 25
    assert {r[2:] for r in uplift.observed_uplift_of(table.limit(0)).collect()} == {(0.0, 0.0, 0.0, 0.0)}


@pytest.mark.parametrize("seed", range(3))
def test_budget_choice_is_within_one_account_of_the_best(spark, seed):
    draw = np.random.default_rng(seed)
    rows = [(f"c{i}", float(v), float(c)) for i, (v, c) in enumerate(zip(draw.integers(-2, 30, 12), draw.integers(0, 20, 12)))]
    budget = [17.0, 40.0, 1000.0][seed]
    table = spark.createDataFrame(rows, "cliente_id string, valor double, coste double")
    found = {r.cliente_id: r.elegido for r in uplift.within_budget(table, budget).collect()}
    assert set(found) == {r[0] for r in rows}
    eligible = [r for r in rows if r[1] > 0 and 0 < r[2] <= budget]
    chosen = [r for r in rows if found[r[0]]]
    assert set(chosen) <= set(eligible) and sum(r[2] for r in chosen) <= budget
    best = max(sum(r[1] for r in s) for k in range(len(eligible) + 1) for s in combinations(eligible, k) if sum(r[2] for r in s) <= budget)
    assert sum(r[1] for r in chosen) + max((r[1] for r in eligible), default=0) >= best
    if sum(r[2] for r in eligible) <= budget:
        assert set(chosen) == set(eligible)


def _known_score(trees, rows, x, known):
    """The trees' sum when only the features ``known`` are."""

    def at(node):
        left, right = trees.left[node], trees.right[node]
        if left == right:
            return trees.value[node]
        if trees.feature[node] in known:
            return at(left if x[trees.feature[node]] <= trees.threshold[node] else right)
        return (rows[left] * at(left) + rows[right] * at(right)) / rows[node]

    return sum(at(root) for root in trees.roots)
