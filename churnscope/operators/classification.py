"""Exact binary-classification quality metrics as DataFrame jobs.

Input everywhere: rows (model, y, score[, cliente_id]) with y in {0, 1}.
Scores are first collapsed to distinct (model, score) rows with positive and
negative counts, so the cost of the ordered part grows with the number of
distinct scores, not rows; the running sums come from the two-level
running total and never put a whole model into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.quantiles import quantile_cut
from churnscope.operators.running import row_positions, running_totals

GUARD = 1e-9

# Classification thresholds 0.00, 0.05, ..., 1.00 as exact decimal literals.
THRESHOLDS = [f"{i * 5 / 100:.2f}" for i in range(21)]


def score_counts(rows: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """(keys, score, pos, neg): label counts per distinct score."""
    return rows.groupBy(*keys, "score").agg(
        F.sum(F.col("y")).cast("bigint").alias("pos"),
        F.sum(1 - F.col("y")).cast("bigint").alias("neg"),
    )


def class_totals(counts: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("pos").cast("bigint").alias("P"), F.sum("neg").cast("bigint").alias("N")
    )


def auc_roc(rows: DataFrame, keys: Sequence[str] = ("model",), counts: DataFrame | None = None) -> DataFrame:
    """ROC AUC with ties counting one half: (keys, n_pos, n_neg, auc_roc).

    AUC = sum over distinct scores of pos * (negatives below + neg / 2),
    divided by P * N; null when either class is empty.
    """
    keys = list(keys)
    counts = counts if counts is not None else score_counts(rows, keys)
    cum = running_totals(counts, keys, ["score"], ["neg"])
    part = cum.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
    )
    return part.select(
        *keys,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc_roc"),
    )


def descending_curve(counts: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Per distinct score in descending order: point number, TP and FP
    (rows with score >= threshold), and the class totals P and N."""
    keys = list(keys)
    withone = counts.withColumn("_one", F.lit(1).cast("bigint"))
    cum = running_totals(withone, keys, ["score"], ["pos", "neg", "_one"], descending=True)
    # One row per model, summed from the materialised running totals.
    totals = class_totals(cum, keys)
    return cum.join(F.broadcast(totals), keys, "inner").select(
        *keys,
        F.col("cum__one").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        "P",
        "N",
    )


def average_precision(rows: DataFrame, keys: Sequence[str] = ("model",), curve: DataFrame | None = None) -> DataFrame:
    """Step-wise average precision: sum of (R_k - R_(k-1)) * P_k; null without
    positives."""
    keys = list(keys)
    curve = curve if curve is not None else descending_curve(score_counts(rows, keys), keys)
    return curve.groupBy(*keys).agg(
        F.when(
            F.max("P") > 0,
            F.sum(F.try_divide(F.col("pos").cast("double"), F.col("P")) * (F.col("tp") / (F.col("tp") + F.col("fp")))),
        ).alias("auc_pr")
    )


def brier(rows: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    return rows.groupBy(*keys).agg(F.avg(F.pow(F.col("score") - F.col("y"), 2)).alias("brier"))


def roc_points(rows: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """ROC points: (0, 0) first, then one per distinct score, descending."""
    keys = list(keys)
    curve = descending_curve(score_counts(rows, keys), keys)
    pts = curve.select(
        *keys,
        "point",
        "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    origin = curve.select(*keys).distinct().select(
        *keys,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(pts)


def pr_points(rows: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Precision-recall points: (recall 0, precision 1) first, then one per
    distinct score, descending, with the base churn rate on every row."""
    keys = list(keys)
    curve = descending_curve(score_counts(rows, keys), keys)
    base = F.col("P") / (F.col("P") + F.col("N"))
    pts = curve.select(
        *keys,
        "point",
        "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
        base.alias("base_rate"),
    )
    origin = curve.select(*keys, "P", "N").distinct().select(
        *keys,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
        base.alias("base_rate"),
    )
    return origin.unionByName(pts)


def cumulative_lift(rows: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Lift of the top d/10 of rows by score (ties by cliente_id), d = 1..10."""
    keys = list(keys)
    ranked = row_positions(rows, keys, ["score", "cliente_id"], descending=[True, False], name="pos")
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("base"))
    tops = totals.select(
        *keys,
        "n",
        "base",
        F.explode(F.sequence(F.lit(1), F.lit(10))).alias("d"),
    ).select(*keys, "n", "base", "d", F.floor(F.col("n") * F.col("d") / 10).cast("bigint").alias("top_n"))
    # Ten cut-offs per model as columns of one small row per model, so the
    # ranked rows are summed once with conditional sums instead of being
    # joined to every cut-off.
    cuts = totals.select(
        *keys, *[F.floor(F.col("n") * d / 10).cast("bigint").alias(f"_top{d}") for d in range(1, 11)]
    )
    sums = ranked.join(F.broadcast(cuts), keys, "inner").groupBy(*keys).agg(
        *[F.sum(F.when(F.col("pos") <= F.col(f"_top{d}"), F.col("y")).otherwise(0)).alias(f"_s{d}") for d in range(1, 11)]
    )
    agg = sums.select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(d).alias("d"), F.col(f"_s{d}").alias("_sum_y")) for d in range(1, 11)])),
    )
    out = tops.join(agg, [*keys, "d"], "left")
    tasa = F.when(F.col("top_n") > 0, F.coalesce(F.col("_sum_y"), F.lit(0)) / F.col("top_n"))
    return out.select(
        *keys,
        F.col("d").cast("int").alias("d"),
        "top_n",
        tasa.alias("tasa"),
        (tasa / (F.col("base") + GUARD)).alias("lift"),
    )


def decile_table(rows: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    keys = list(keys)
    binned = quantile_cut(rows, "score", 10, out_col="decil", keys=keys)
    base = rows.groupBy(*keys).agg(F.avg("y").alias("_base"))
    per = binned.groupBy(*keys, "decil").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("churn_real"), F.avg("score").alias("score_medio")
    )
    return per.join(base, keys).select(
        *keys, "decil", "n", "churn_real", "score_medio", (F.col("churn_real") / (F.col("_base") + GUARD)).alias("lift")
    )


def calibration_bins(rows: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Ten right-closed probability bins; bin 0 is [0, 0.1]."""
    keys = list(keys)
    s = F.col("score")
    inner_edges = [F.lit(i / 10) for i in range(1, 10)]
    b = sum(F.when(s > e, 1).otherwise(0) for e in inner_edges)
    return (
        rows.select(*keys, "y", "score", b.cast("int").alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("prob_true"), F.avg("score").alias("prob_pred"))
    )


def _quality(tp, fp, tn, fn):
    precision = tp / (tp + fp + GUARD)
    recall = tp / (tp + fn + GUARD)
    return [
        precision.alias("precision"),
        recall.alias("recall"),
        (2 * precision * recall / (precision + recall + GUARD)).alias("f1"),
        (tn / (tn + fp + GUARD)).alias("specificity"),
    ]


def threshold_sweep(rows: DataFrame, thresholds: Sequence[str] = THRESHOLDS, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Confusion counts and quality metrics at each threshold (score >= u).

    All thresholds are conditional sums of one aggregate over distinct-score
    counts, so rows are not multiplied by the number of thresholds.
    """
    keys = list(keys)
    counts = score_counts(rows, keys)
    aggs = []
    for j, u in enumerate(thresholds):
        hit = F.col("score") >= F.lit(float(u))
        aggs += [
            F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias(f"tp{j}"),
            F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias(f"fp{j}"),
        ]
    wide = counts.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), *aggs)
    per_u = F.array(
        *[
            F.struct(
                F.lit(float(u)).alias("umbral"),
                F.col(f"tp{j}").cast("bigint").alias("tp"),
                F.col(f"fp{j}").cast("bigint").alias("fp"),
                (F.col("_N") - F.col(f"fp{j}")).cast("bigint").alias("tn"),
                (F.col("_P") - F.col(f"tp{j}")).cast("bigint").alias("fn"),
            )
            for j, u in enumerate(thresholds)
        ]
    )
    long = wide.select(*keys, F.inline(per_u))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return long.select(*keys, "umbral", "tp", "fp", "tn", "fn", *_quality(tp, fp, tn, fn))


def confusion(rows: DataFrame, umbral: float = 0.5, keys: Sequence[str] = ("model",)) -> DataFrame:
    return threshold_sweep(rows, [repr(float(umbral))], keys)
