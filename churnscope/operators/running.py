"""Running totals over an ordered column without a single-task window.

``Window.orderBy(x)`` with no partition key pulls every row into one task,
and partitioning only by a model or feature name does the same for each of
a handful of groups. Every curve in this library (AUC, precision-recall,
ROC, lift, uplift gain, Kaplan-Meier, KS) needs a running sum in score or
time order, so it is built once here, in two levels:

1. The rows are range-partitioned on (keys, order); the partition id is a
   coarse bucket whose buckets follow the sort order. Equal sort values land
   in one bucket.
2. Within each bucket a window computes the running total; bucket totals
   (at most buckets + groups rows) get a small window that turns them into
   offsets, joined back on (keys, bucket).

The bucketed rows are checkpointed once, because every consumer must see
the same bucket numbering.

The inputs are normally already collapsed to distinct (key, value) rows with
counts, so a value shared by a third of all rows is a single input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint_root

_BUCKET = "_rt_bucket"


def _sort_col(name: str, descending: bool) -> Column:
    return F.col(name).desc() if descending else F.col(name).asc()


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    descending: bool | Sequence[bool] = False,
    prefix: str = "cum_",
    buckets: int | None = None,
    product: bool = False,
) -> DataFrame:
    """Add ``prefix + m`` = running total of each measure within ``keys``.

    The total is inclusive of the current row, in the order of ``order``
    (ascending unless ``descending``). ``order`` must make rows unique within
    a key group, or tied rows get an arbitrary but consistent order. With
    ``product=True`` the running product is computed instead of the sum.
    """
    keys = list(keys)
    order = list(order)
    desc = [descending] * len(order) if isinstance(descending, bool) else list(descending)
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(k).asc() for k in keys] + [_sort_col(o, d) for o, d in zip(order, desc)]
    # The range partitioner samples its bounds, so two executions of the same
    # exchange may number the buckets differently. The bucketed rows are
    # therefore written once to the checkpoint folder, and the running sums,
    # bucket totals and offsets all read that single copy.
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(max(1, buckets), *sort_exprs)
        .withColumn(_BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    agg = F.product if product else F.sum
    w_in = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(*[_sort_col(o, d) for o, d in zip(order, desc)])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = ranged.select("*", *[agg(m).over(w_in).alias(f"_rt_in_{m}") for m in measures])

    totals = ranged.groupBy(*keys, _BUCKET).agg(*[agg(m).alias(f"_rt_bt_{m}") for m in measures])
    w_off = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    neutral = F.lit(1.0) if product else F.lit(0)
    offsets = totals.select(
        *keys,
        _BUCKET,
        *[F.coalesce(agg(f"_rt_bt_{m}").over(w_off), neutral).alias(f"_rt_off_{m}") for m in measures],
    )
    joined = within.join(offsets, on=[*keys, _BUCKET], how="inner")
    out_cols = []
    for m in measures:
        combined = (
            F.col(f"_rt_in_{m}") * F.col(f"_rt_off_{m}")
            if product
            else F.col(f"_rt_in_{m}") + F.col(f"_rt_off_{m}")
        )
        out_cols.append(combined.alias(prefix + m))
    drop = [_BUCKET] + [f"_rt_in_{m}" for m in measures] + [f"_rt_off_{m}" for m in measures]
    return joined.select("*", *out_cols).drop(*drop)


def row_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool | Sequence[bool] = False,
    name: str = "pos",
) -> DataFrame:
    """1-based position of each row within ``keys`` in the given order."""
    ones = df.withColumn("_rt_one", F.lit(1).cast("bigint"))
    out = running_totals(ones, keys, order, ["_rt_one"], descending=descending, prefix="_rt_cum")
    return out.withColumnRenamed("_rt_cum_rt_one", name).drop("_rt_one")
