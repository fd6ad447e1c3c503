"""Time to an event for rows that may not have had it yet.

A row lasts longer than t with probability exp(-H(t)), H(t) = exp(a + b x) (1 + t)^k.
Rows without an event only say that they lasted so long. In (a, b, k) the penalised
likelihood is concave, so Newton steps find its maximum; each takes one pass over the
rows, of which only a matrix as wide as x comes back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows worked on at once.
ROWS = 8192


@dataclass
class TimeToEvent:
    a: float
    b: np.ndarray
    k: float


def _hazard_moments(rows: DataFrame, theta: np.ndarray) -> np.ndarray:
    """Sum over all rows of H z z', z = (1, x, ln(1 + t)) and H = exp(theta z)."""
    size = len(theta)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                z = whole.slice(start, ROWS).column("z").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                with np.errstate(over="ignore", invalid="ignore"):
                    total += (z * np.exp(z @ theta)[:, None]).T @ z
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "v"])

    found = rows.select("z").mapInArrow(run, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v")).toArrow()
    total = np.zeros((size, size))
    total[found.column(0).to_numpy(), found.column(1).to_numpy()] = found.column(2).to_numpy()
    return total


def fit_time_to_event(rows: DataFrame, n_variables: int) -> TimeToEvent | None:
    """The maximum of the likelihood less half the squares of b.

    ``rows`` has t (0 or more), event (0 or 1) and x, an array of ``n_variables``.
    None if there is no finite maximum: no event, or none before the longest time.
    """
    u = F.log1p("t")
    rows = rows.select("event", u.alias("u"), F.concat(F.array(F.lit(1.0)), "x", F.array(u)).alias("z")).checkpoint()
    size = n_variables + 2
    happened = F.col("event") == 1
    stats = rows.agg(
        F.count_if(happened), F.min(F.when(happened, F.col("u"))), F.max("u"), *[F.sum(F.when(happened, F.col("z")[i])) for i in range(size)]
    ).first()
    events, first, last = stats[:3]
    if not events or first >= last:
        return None
    at_events = np.array(stats[3:], float)
    penalty = np.array([0.0, *[1.0] * n_variables, 0.0])

    def value(theta: np.ndarray, moments: np.ndarray) -> float:
        return theta @ at_events + events * math.log(theta[-1]) - moments[0, 0] - penalty @ theta**2 / 2

    theta = np.zeros(size)
    theta[-1] = 1.0
    theta[0] = math.log(events / _hazard_moments(rows, theta)[0, 0])
    moments = _hazard_moments(rows, theta)
    while True:
        shape = np.eye(size)[-1] / theta[-1]
        gradient = at_events + events * shape - moments[0] - penalty * theta
        curvature = moments + np.diag(penalty) + events * np.outer(shape, shape)
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-9:
            return TimeToEvent(float(theta[0]), theta[1:-1], float(theta[-1]))
        now = value(theta, moments)
        while True:
            tried = theta + step
            if tried[-1] > 0:
                moments = _hazard_moments(rows, tried)
                if np.isfinite(moments).all() and value(tried, moments) >= now - 1e-9 * abs(now):
                    break
            step = step / 2
        theta = tried
