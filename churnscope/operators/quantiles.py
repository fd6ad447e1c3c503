"""Exact and approximate quantiles, and tie-safe quantile binning.

Spark's exact ``percentile`` merges a map of every distinct value into the
final task, which does not scale to a full month at cluster size. The exact
quantiles here collapse values to distinct (value, count) rows, take running
counts with the two-level running total, and pick the order statistics by
position with a broadcast of the (small) list of wanted positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.running import running_totals

# Values and edges are compared after rounding to this many decimals, so
# that last-bit differences between engines cannot move a row across a bin.
EDGE_DIGITS = 9


def long_values(df: DataFrame, value_cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column, value) rows, one per input row and value column."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in value_cols]
    )
    return df.select(*keys, F.inline(pairs))


def exact_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolated quantiles of each value column, per key group.

    Quantile p sits at position p * (n - 1) of the sorted non-null values
    (0-based); between two positions the value is interpolated. Returns
    (keys..., column, i, p, quantile) with i the index into ``probs``.

    The values are first collapsed to distinct (group, value, count) rows;
    running counts over range buckets then locate the order statistics, so no
    task or driver ever holds a large group.
    """
    kc = [*keys, "column"]
    values = long_values(df, value_cols, keys).where(F.col("value").isNotNull())
    counts = values.groupBy(*kc, "value").agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, kc, ["value"], ["n"])
    # The running count reads the checkpointed buckets; its maximum is the
    # group total, so the input is not aggregated a second time.
    totals = cum.groupBy(*kc).agg(F.max("cum_n").alias("total"))
    wanted = totals.select(
        *kc,
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("i", "p"),
        "total",
    ).select(*kc, "i", "p", (F.col("p") * (F.col("total") - 1)).alias("position"))
    targets = wanted.select(
        *[F.col(c).alias(f"_t_{c}") for c in kc],
        "i",
        "p",
        "position",
        F.explode(
            F.array_distinct(F.array(F.floor("position"), F.ceil("position")))
        ).alias("target"),
    )
    # At most len(probs) * 2 rows per key group: safe to broadcast.
    cond = [F.col(c) == F.col(f"_t_{c}") for c in kc] + [
        F.col("target") >= F.col("cum_n") - F.col("n"),
        F.col("target") < F.col("cum_n"),
    ]
    hits = cum.join(F.broadcast(targets), on=cond, how="inner").select(
        *kc, "i", "p", "position", "target", "value"
    )
    per = hits.groupBy(*kc, "i", "p", "position").agg(
        F.min_by("value", "target").alias("v_lo"), F.max_by("value", "target").alias("v_hi")
    )
    frac = F.col("position") - F.floor("position")
    return per.select(
        *kc, "i", "p", (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("quantile")
    )


def approx_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Same shape as :func:`exact_quantiles` from ``percentile_approx``.

    Each quantile's rank is within ``n / accuracy`` of the exact rank; the
    sketch is a fixed-size partial aggregate, so it suits months too large
    for the exact pass.
    """
    kc = [*keys, "column"]
    values = long_values(df, value_cols, keys).where(F.col("value").isNotNull())
    arr = F.array(*[F.lit(float(p)) for p in probs])
    q = values.groupBy(*kc).agg(F.percentile_approx("value", arr, accuracy).alias("qs"))
    return q.select(
        *kc,
        F.posexplode(F.arrays_zip(arr.alias("p"), F.col("qs").alias("quantile"))).alias("i", "z"),
    ).select(*kc, "i", F.col("z.p").alias("p"), F.col("z.quantile").alias("quantile"))


def _key_of(row, keys: Sequence[str]) -> tuple:
    return tuple(row[k] for k in keys)


def quantile_edges(
    df: DataFrame,
    value_cols: Sequence[str],
    q: int,
    keys: Sequence[str] = (),
    approximate: bool = False,
) -> dict[tuple, dict[str, list[float]]]:
    """Distinct, rounded, sorted cut edges per key group and column.

    The quantiles are computed by a distributed job; only the edges (at most
    q + 1 numbers per column and key group) come back to the driver, where
    they become literals of the binning projection. Callers pass keys with
    a small, known number of groups (models, months).
    """
    probs = [i / q for i in range(q + 1)]
    quant = (approx_quantiles if approximate else exact_quantiles)(df, list(value_cols), probs, keys)
    out: dict[tuple, dict[str, list[float]]] = {}
    for row in quant.collect():
        key = _key_of(row, keys)
        out.setdefault(key, {}).setdefault(row["column"], []).append((row["i"], row["quantile"]))
    return {key: {col: distinct_edges(pairs) for col, pairs in cols.items()} for key, cols in out.items()}


def distinct_edges(pairs: list[tuple[int, float]]) -> list[float]:
    """Rounded edges in quantile order with repeats dropped."""
    distinct: list[float] = []
    for _, v in sorted(pairs):
        r = round(v, EDGE_DIGITS)
        if not distinct or r != distinct[-1]:
            distinct.append(r)
    return distinct


def bin_from_edges(value: Column, edges: list[float]) -> Column:
    """Right-closed bin 1..k of ``value`` for distinct sorted edges e_0..e_k.

    bin = j for e_(j-1) < x <= e_j, and 1 for x <= e_0; null for a null
    value. With literal edges this is a sum of comparisons that stays in
    generated code.
    """
    x = F.round(value, EDGE_DIGITS)
    inner = edges[1:-1]
    b = F.lit(1)
    for e in inner:
        b = b + F.when(x > F.lit(float(e)), 1).otherwise(0)
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(b.cast("int"))


def by_key(keys: Sequence[str], per_key: dict[tuple, Column], default: Column) -> Column:
    """Pick the expression of the row's key group from a small literal map."""
    if not keys:
        return per_key.get((), default)
    expr = None
    for key, col in per_key.items():
        cond = None
        for k, v in zip(keys, key):
            c = F.col(k) == F.lit(v) if v is not None else F.col(k).isNull()
            cond = c if cond is None else cond & c
        expr = F.when(cond, col) if expr is None else expr.when(cond, col)
    return default if expr is None else expr.otherwise(default)


def quantile_cut(
    df: DataFrame,
    value_col: str,
    q: int,
    out_col: str = "bin",
    keys: Sequence[str] = (),
    approximate: bool = False,
    with_n_bins: str | None = None,
) -> DataFrame:
    """Add ``out_col`` = quantile bin 1..k of ``value_col`` within ``keys``.

    Edges are the quantiles at i/q; duplicate edges are dropped and bins
    renumbered 1..k, so equal values always share a bin and a column with
    heavy ties simply gets fewer bins. Nulls get a null bin.
    """
    return quantile_cut_many(
        df, {value_col: out_col}, q, keys=keys, approximate=approximate,
        n_bins_cols={value_col: with_n_bins} if with_n_bins else None,
    )


def quantile_cut_many(
    df: DataFrame,
    columns: dict[str, str],
    q: int,
    keys: Sequence[str] = (),
    approximate: bool = False,
    n_bins_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Quantile-bin several columns: {value column: bin column}.

    The edges of all columns come from one distinct-value job.
    """
    keys = list(keys)
    edges = quantile_edges(df, list(columns), q, keys, approximate)
    out = df
    null_int = F.lit(None).cast("int")
    for c, name in columns.items():
        per_key = {
            key: bin_from_edges(F.col(c).cast("double"), cols[c]) for key, cols in edges.items() if c in cols
        }
        out = out.withColumn(name, by_key(keys, per_key, null_int))
        if n_bins_cols and n_bins_cols.get(c):
            counts = {key: F.lit(max(len(cols[c]) - 1, 1)) for key, cols in edges.items() if c in cols}
            out = out.withColumn(n_bins_cols[c], by_key(keys, counts, null_int).cast("int"))
    return out
