"""Size of training inputs, and models fitted at the same time."""

from __future__ import annotations

import threading

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnscope.plans.models import fit_together, training_tasks
from churnscope.plans.uplift import ArmModels


def test_large_training_inputs_use_every_core():
    assert training_tasks(0, 12) == training_tasks(20_000, 12) == 1
    assert training_tasks(900_000, 12) == 12
    assert training_tasks(5_400_000, 12) == 36


def test_independent_models_are_fitted_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=20)
    assert sorted(fit_together(spark, [both.wait, both.wait])) == [0, 1]


class KnownModel:
    """Stands for a fitted classifier that finds 0.75 everywhere."""

    def transform(self, rows):
        return rows.withColumn("probability", array_to_vector(F.array(F.lit(0.25), F.lit(0.75))))


def test_models_of_both_arms_are_fitted_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=20)

    def model(self, arm):
        both.wait()
        return KnownModel()

    monkeypatch.setattr(ArmModels, "_model", model)
    scored = ArmModels.__new__(ArmModels).score(spark.range(3)).collect()
    assert [(r["p_treat"], r["uplift"]) for r in scored] == [(0.75, 0.0)] * 3
