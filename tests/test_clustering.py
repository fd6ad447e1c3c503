"""k-means over all starts at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnscope.operators.clustering import best_clusters, nearest
from churnscope.plans.models import first_centres


def test_all_starts_share_one_job_per_round(spark):
    draws = np.random.default_rng(3)
    middle = draws.normal(size=(6, 2)) * 4
    x = middle[draws.integers(0, 6, 900)] + draws.normal(size=(900, 2))
    points = spark.createDataFrame([(f"c{i}", [float(v) for v in row]) for i, row in enumerate(x)], "id string, x array<double>").repartition(3).checkpoint()
    starts = first_centres(points, seed=7)
    spark.sparkContext.setJobGroup("clusters", "clusters")
    centres, cost = best_clusters(points, starts)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("clusters")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert starts.shape == (10, 4, 2) and len(jobs) <= 100 + 1

    labels = np.array([r[1] for r in sorted(points.select(F.substring("id", 2, 9).cast("int"), nearest("x", centres)).collect())])
    assert np.allclose([x[labels == i].mean(axis=0) for i in range(4)], centres)
    assert cost == pytest.approx(((x - centres[labels]) ** 2).sum())
    vectors = points.select(array_to_vector("x").alias("features")).checkpoint()
    single = min(KMeans(k=4, seed=s, maxIter=100, tol=1e-9).fit(vectors).summary.trainingCost for s in range(7, 10))
    assert cost <= single * (1 + 1e-9)


def test_fewer_different_points_than_clusters(spark):
    points = spark.createDataFrame([(str(i), [float(i % 2)]) for i in range(8)], "id string, x array<double>").checkpoint()
    centres, cost = best_clusters(points, first_centres(points, seed=1))
    assert cost == 0 and set(centres.ravel()) == {0.0, 1.0}
