"""k-means from several random starts at once.

Every round is one short job for all starts together: tasks add up their points per
start and cluster, and only these sums come back. What a round costs is mostly the job
itself, so ten starts take hardly longer than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _each_part(points: DataFrame, found: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Numbers that ``found`` makes of the points of each batch, stacked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array([found(x).ravel()], pa.list_(pa.float64()))], ["found"])

    return np.array([row[0] for row in points.select("x").mapInArrow(run, "found array<double>").collect()])


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre."""
    return sum((x[:, i, None] - centres[None, :, i]) ** 2 for i in range(x.shape[1]))


def best_clusters(points: DataFrame, centres: np.ndarray, rounds: int = 100, tolerance: float = 1e-9) -> tuple[np.ndarray, float]:
    """Centres with the least sum of squared distances over all starts, and that sum.

    ``centres`` has the first centres of every start. ``points`` has x, an array of
    numbers; it is read once per round, so it should be stored. A start ends when none of its centres moves further than
    ``tolerance``. A cluster that loses all its points keeps its centre.
    """
    centres = centres.copy()
    starts, k = centres.shape[:2]
    moving = np.arange(starts)

    def sums_for(now: np.ndarray) -> np.ndarray:
        """Per start and cluster: points, their sum, and their squared distances."""

        def add(x: np.ndarray) -> np.ndarray:
            total = []
            for own in now:
                far = _distances(x, own)
                label = far.argmin(axis=1)
                weights = [None, *x.T, far[np.arange(len(x)), label]]
                total.append([np.bincount(label, w, k) for w in weights])
            return np.array(total, float).transpose(0, 2, 1)

        return _each_part(points, add).sum(axis=0).reshape(len(now), k, -1)

    for _ in range(rounds):
        sums = sums_for(centres[moving])
        n = sums[:, :, :1]
        moved = np.where(n > 0, sums[:, :, 1:-1] / np.maximum(n, 1), centres[moving])
        step = np.sqrt(((moved - centres[moving]) ** 2).sum(axis=2)).max(axis=1)
        centres[moving] = moved
        moving = moving[step > tolerance]
        if not len(moving):
            break
    cost = sums_for(centres)[:, :, -1].sum(axis=1)
    best = int(cost.argmin())
    return centres[best], float(cost[best])


def nearest(x: str, centres: np.ndarray) -> F.Column:
    """Number of the centre closest to the array column ``x``, the first of equals."""
    far = [sum((F.col(x)[i] - F.lit(float(c))) ** 2 for i, c in enumerate(centre)) for centre in centres]
    return (F.array_position(F.array(*far), F.array_min(F.array(*far))) - 1).cast("int")
