"""Summaries of distributions that can be compared later without the rows.

A summary keeps, for at most ``POINTS`` + 1 values, the exact number of rows below
the value and up to it. Between two kept values lie fewer than one in ``POINTS``
rows, so the largest difference of two distribution functions follows from their
summaries to within 1 / ``POINTS``, and exactly if neither had more values than that.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.running import running_totals

POINTS = 500


def summarise(rows: DataFrame, keys: list[str], value: str = "value", points: int = POINTS) -> DataFrame:
    """(keys..., n, points): one row per key with its summary, an array of
    (value, below, upto) in ascending order."""
    counts = rows.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    values = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_values"))
    cum = running_totals(counts, keys, ["v"], ["c"]).join(F.broadcast(sizes.join(values, keys)), keys)
    below = F.col("cum_c") - F.col("c")
    passes = F.floor(F.col("cum_c") * points / F.col("n")) > F.floor(below * points / F.col("n"))
    kept = cum.where(passes | (F.col("_values") <= points))
    point = F.struct(F.col("v").alias("value"), below.alias("below"), F.col("cum_c").alias("upto"))
    return kept.groupBy(*keys).agg(F.first("n").alias("n"), F.sort_array(F.collect_list(point)).alias("points"))


def _shares(points: list, n: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of rows below each of the values ``at``, and up to it; the middle of
    what is possible between kept values."""
    value, below, upto = (np.array(c, float) for c in zip(*points))
    after = np.searchsorted(value, at, "right")
    kept = value[np.maximum(after - 1, 0)] == at
    least = np.concatenate(([0.0], upto))[after]
    between = (least + np.concatenate((below, [n]))[after]) / 2
    last = np.maximum(after - 1, 0)
    return np.where(kept, below[last], between) / n, np.where(kept, upto[last], between) / n


def largest_difference(points_a: list, n_a: int, points_b: list, n_b: int) -> float:
    """Kolmogorov-Smirnov statistic of two summaries."""
    at = np.unique([p[0] for p in (*points_a, *points_b)])
    pairs = zip(_shares(points_a, n_a, at), _shares(points_b, n_b, at))
    return float(max(np.abs(a - b).max() for a, b in pairs))
