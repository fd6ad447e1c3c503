"""Identities of clusters over months, and the accounts that move between them."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import numpy as np
import pytest

from churnscope.plans import microsegment_flows as mf
from churnscope.plans.models import CLUSTER_COLUMNS


@pytest.mark.parametrize("sizes", [(4, 4), (3, 4), (4, 2)])
def test_pairs_are_the_best_of_all(sizes):
    draw = np.random.default_rng(sum(sizes))
    a, b = (draw.normal(size=(n, 3)) for n in sizes)
    found = mf.best_pairs(a, b)
    assert len(found) == min(sizes) == len(set(found.values()))

    def cost(pairs):
        return sum(((a[i] - b[j]) ** 2).sum() for j, i in pairs)

    options = [zip(range(sizes[1]), p) for p in permutations(range(sizes[0]), sizes[1])] if sizes[1] <= sizes[0] else [
        zip(p, range(sizes[0])) for p in permutations(range(sizes[1]), sizes[0])
    ]
    assert cost(found.items()) == pytest.approx(min(cost(o) for o in options))


def _month(spark, centres, labels):
    draw = np.random.default_rng(1)
    rows = [(label, *map(float, draw.normal(c, 0.1, 5))) for c, label in zip(centres, labels) for _ in range(30)]
    return spark.createDataFrame(rows, "label int, " + ", ".join(f"{c} double" for c in CLUSTER_COLUMNS))


def test_identities_last_whatever_the_labels(spark):
    first = _month(spark, [0, 5, 9], [0, 1, 2])
    second = _month(spark, [9.5, 0.4, 20, 5.2], [0, 1, 2, 3])
    third = _month(spark, [21, 5, 1], [2, 0, 1])
    assert mf.followed_clusters([first, second, third]) == [{0: 0, 1: 1, 2: 2}, {0: 2, 1: 0, 2: 3, 3: 1}, {2: 3, 0: 1, 1: 0}]


def test_flows_count_every_account_once(spark):
    months = [dt.date(2026, m, 1) for m in (1, 2, 4)]
    rows = [(months[0], "a", 0), (months[0], "b", 1), (months[1], "a", 1), (months[1], "c", 1), (months[2], "a", 1)]
    found = mf.flows(spark.createDataFrame(rows, "periodo date, cliente_id string, identidad int"), months)
    assert sorted(tuple(r) for r in found.collect()) == [
        (months[1], -1, 1, 1), (months[1], 0, 1, 1), (months[1], 1, -1, 1), (months[2], 1, -1, 1), (months[2], 1, 1, 1),
    ]
