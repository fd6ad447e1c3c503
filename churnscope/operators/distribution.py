"""Distribution summaries at scale: equal-width histograms, two-dimensional
binned counts and box-plot statistics.

A chart of a hundred million points is a histogram or a grid of counts; the
data behind every chart is computed here as a grouped aggregate with the
range (min, max) taken in a one-row aggregate and applied as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.quantiles import exact_quantiles


def _dbl(v) -> Column:
    return F.lit(v).cast("double")


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 0..bins-1 of x on [lo, hi]; x = hi falls in the last bin.

    When hi = lo every value is in bin 0.
    """
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width).cast("int")
    return F.when(x.isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), raw)
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    group: str | None = None,
    group_alias: str = "grupo",
    lo_hi_from: DataFrame | None = None,
) -> DataFrame:
    """Equal-width histogram of ``column`` split by ``group``.

    lo and hi are the min and max of the column over ``lo_hi_from`` (default
    all rows of ``df``). Every (group, bin) pair is returned, empty bins with
    n = 0. densidad = n / (group rows * width), null when width is 0.
    Null values are left out.
    """
    src = lo_hi_from if lo_hi_from is not None else df
    lo, hi = src.agg(F.min(F.col(column).cast("double")), F.max(F.col(column).cast("double"))).first()
    x = F.col(column).cast("double")
    g = F.col(group).cast("string") if group else F.lit(None).cast("string")
    vals = df.select(g.alias(group_alias), x.alias("_x")).where(F.col("_x").isNotNull())
    lo_c, hi_c = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    binned = vals.select(group_alias, equal_width_bin(F.col("_x"), lo_c, hi_c, bins).alias("bin"))
    counts = binned.groupBy(group_alias, "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(group_alias).agg(F.sum("n").alias("_rows"))
    grid = totals.select(group_alias, "_rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    # Null-safe on the group: a null group value is a group of its own.
    cells = counts.select(F.col(group_alias).alias("_g"), F.col("bin").alias("_b"), "n")
    cond = [F.col(group_alias).eqNullSafe(F.col("_g")), F.col("bin") == F.col("_b")]
    full = grid.join(cells, cond, "left").select(group_alias, "_rows", "bin", "n")
    width = (hi_c - lo_c) / F.lit(float(bins))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return full.select(
        group_alias,
        F.col("bin").cast("int").alias("bin"),
        lo_c.alias("lo"),
        hi_c.alias("hi"),
        n.alias("n"),
        F.when(width > 0, n / (F.col("_rows") * width)).alias("densidad"),
    )


def grid_counts(
    df: DataFrame, x: str, y: str, bx: int, by: int, group: str
) -> DataFrame:
    """Counts and cell means on an equal-width bx-by-by grid per group."""
    xlo, xhi, ylo, yhi = df.agg(
        F.min(F.col(x).cast("double")),
        F.max(F.col(x).cast("double")),
        F.min(F.col(y).cast("double")),
        F.max(F.col(y).cast("double")),
    ).first()
    cells = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        group,
        equal_width_bin(F.col(x).cast("double"), _dbl(xlo), _dbl(xhi), bx).alias("bx"),
        equal_width_bin(F.col(y).cast("double"), _dbl(ylo), _dbl(yhi), by).alias("by"),
        F.col(x).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
    )
    return cells.groupBy(group, "bx", "by").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("x_medio"), F.avg("_y").alias("y_medio")
    )


def box_stats(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of ``value`` per key.

    ``long_df`` holds (keys..., value). Quartiles are linearly interpolated;
    bigote_inf / bigote_sup are the most extreme values inside the fences.
    """
    keys = list(keys)
    vals = long_df.where(F.col("value").isNotNull())
    q = exact_quantiles(vals, ["value"], [0.25, 0.5, 0.75], keys)
    quart = q.groupBy(*keys).agg(
        F.max(F.when(F.col("i") == 0, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("i") == 1, F.col("quantile"))).alias("mediana"),
        F.max(F.when(F.col("i") == 2, F.col("quantile"))).alias("q3"),
    )
    # One row per box of the chart: the values stay where they are.
    fenced = vals.join(F.broadcast(quart), keys, "inner").select(
        *keys,
        "value",
        "q1",
        "mediana",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    return fenced.groupBy(*keys, "q1", "mediana", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("bigote_inf"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("bigote_sup"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("n_atipicos"),
    ).select(*keys, "n", "q1", "mediana", "q3", "bigote_inf", "bigote_sup", "n_atipicos")
