"""Model quality on labelled production scores (champion and challenger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators import classification as clf
from churnscope.plans.scoring import evaluation_rows_for, evaluation_sql
from churnscope.session import fresh_work_path
from churnscope.sources.catalog import Tables


def _rows(spark: SparkSession, tables_dir: str, month) -> DataFrame:
    return evaluation_rows_for(Tables(spark, tables_dir), month)


def comparison_of(rows: DataFrame) -> DataFrame:
    """n, AUC, average precision and Brier per model, best AUC first."""
    counts = clf.score_counts(rows)
    auc = clf.auc_roc(rows, counts=counts).select("model", "auc_roc")
    ap = clf.average_precision(rows, curve=clf.descending_curve(counts))
    br = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("score") - F.col("y"), 2)).alias("brier")
    )
    joined = br.join(auc, "model", "left").join(ap, "model", "left")
    # One row per model: a small, unpartitioned window.
    w = Window.orderBy(F.col("auc_roc").desc_nulls_last(), F.col("model").asc())
    return joined.select(
        "model",
        "n",
        F.bround("auc_roc", 4).alias("auc_roc"),
        F.bround("auc_pr", 4).alias("auc_pr"),
        F.bround("brier", 4).alias("brier"),
    ).withColumn("rank", F.row_number().over(w).cast("int"))


def auc_roc(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.auc_roc(_rows(spark, tables_dir, month))


def average_precision(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.average_precision(_rows(spark, tables_dir, month))


def brier(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.brier(_rows(spark, tables_dir, month))


def model_comparison(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return comparison_of(_rows(spark, tables_dir, month))


def best_model(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return comparison_of(_rows(spark, tables_dir, month)).where(F.col("rank") == 1).select("model", "auc_roc")


def roc_curve(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.roc_points(_rows(spark, tables_dir, month))


def pr_curve(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.pr_points(_rows(spark, tables_dir, month))


def cumulative_lift(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.cumulative_lift(_rows(spark, tables_dir, month))


def decile_table(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.decile_table(_rows(spark, tables_dir, month))


def calibration(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.calibration_bins(_rows(spark, tables_dir, month))


def confusion(spark: SparkSession, tables_dir: str, month=None, umbral: float = 0.5) -> DataFrame:
    return clf.confusion(_rows(spark, tables_dir, month), umbral)


def threshold_metrics(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return clf.threshold_sweep(_rows(spark, tables_dir, month))


def model_evaluation_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, month=None) -> DataFrame:
    """Write every model-quality table of month M under ``out_dir``.

    The evaluation rows are materialised once and each table reads that
    copy. Returns the comparison table.
    """
    out_dir = out_dir or fresh_work_path(spark, "model_evaluation")
    base = f"{out_dir}/evaluation_rows"
    _rows(spark, tables_dir, month).write.mode("overwrite").parquet(base)
    rows = spark.read.parquet(base)
    clf.roc_points(rows).write.mode("overwrite").parquet(f"{out_dir}/roc_curve")
    clf.pr_points(rows).write.mode("overwrite").parquet(f"{out_dir}/pr_curve")
    clf.cumulative_lift(rows).write.mode("overwrite").parquet(f"{out_dir}/cumulative_lift")
    clf.decile_table(rows).write.mode("overwrite").parquet(f"{out_dir}/decile_table")
    clf.calibration_bins(rows).write.mode("overwrite").parquet(f"{out_dir}/calibration")
    clf.threshold_sweep(rows).write.mode("overwrite").parquet(f"{out_dir}/threshold_metrics")
    comparison_of(rows).drop("rank").write.mode("overwrite").parquet(f"{out_dir}/model_comparison")
    return spark.read.parquet(f"{out_dir}/model_comparison")


# ---- reference SQL (DuckDB) --------------------------------------------------

_COUNTS_CTE = """, sc AS (SELECT model, score, sum(y) AS pos, sum(1 - y) AS neg FROM ev GROUP BY model, score),
tot AS (SELECT model, sum(pos) AS P, sum(neg) AS N, count(*) AS k FROM sc GROUP BY model),
asc_c AS (SELECT *, COALESCE(sum(neg) OVER (PARTITION BY model ORDER BY score
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM sc),
desc_c AS (SELECT sc.*, row_number() OVER (PARTITION BY model ORDER BY score DESC) AS point,
            sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
            sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
           FROM sc),
auc AS (SELECT model, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
          CASE WHEN sum(pos) > 0 AND sum(neg) > 0
               THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc_roc
        FROM asc_c GROUP BY model),
ap AS (SELECT d.model, CASE WHEN max(t.P) > 0 THEN sum((d.pos / t.P) * (d.tp / (d.tp + d.fp))) END AS auc_pr
       FROM desc_c d JOIN tot t USING (model) GROUP BY d.model),
br AS (SELECT model, count(*) AS n, avg((score - y) * (score - y)) AS brier FROM ev GROUP BY model)"""

AUC_ROC_SQL = evaluation_sql(_COUNTS_CTE + "\nSELECT model, n_pos, n_neg, auc_roc FROM auc")
AVERAGE_PRECISION_SQL = evaluation_sql(_COUNTS_CTE + "\nSELECT model, auc_pr FROM ap")
BRIER_SQL = evaluation_sql(_COUNTS_CTE + "\nSELECT model, brier FROM br")
MODEL_COMPARISON_SQL = evaluation_sql(
    _COUNTS_CTE
    + """
SELECT br.model, br.n, round_even(auc.auc_roc, 4) AS auc_roc, round_even(ap.auc_pr, 4) AS auc_pr,
  round_even(br.brier, 4) AS brier,
  row_number() OVER (ORDER BY round_even(auc.auc_roc, 4) DESC NULLS LAST, br.model ASC)::INTEGER AS rank
FROM br LEFT JOIN auc USING (model) LEFT JOIN ap USING (model)"""
)
BEST_MODEL_SQL = evaluation_sql(
    _COUNTS_CTE
    + """
SELECT model, round_even(auc_roc, 4) AS auc_roc FROM auc
ORDER BY round_even(auc_roc, 4) DESC NULLS LAST, model ASC LIMIT 1"""
)
ROC_CURVE_SQL = evaluation_sql(
    _COUNTS_CTE
    + """
SELECT model, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot
UNION ALL
SELECT d.model, d.point::INTEGER, d.score AS threshold,
  CASE WHEN t.N = 0 THEN NULL ELSE d.fp / t.N END AS fpr, CASE WHEN t.P = 0 THEN NULL ELSE d.tp / t.P END AS tpr
FROM desc_c d JOIN tot t USING (model)"""
)
PR_CURVE_SQL = evaluation_sql(
    _COUNTS_CTE
    + """
SELECT model, 0 AS point, NULL::DOUBLE AS threshold, 1.0 AS precision, 0.0 AS recall, P / (P + N) AS base_rate FROM tot
UNION ALL
SELECT d.model, d.point::INTEGER, d.score AS threshold, d.tp / (d.tp + d.fp) AS precision,
  CASE WHEN t.P = 0 THEN NULL ELSE d.tp / t.P END AS recall, t.P / (t.P + t.N) AS base_rate
FROM desc_c d JOIN tot t USING (model)"""
)
CUMULATIVE_LIFT_SQL = evaluation_sql(
    """, r AS (SELECT model, y, row_number() OVER (PARTITION BY model ORDER BY score DESC, cliente_id ASC) AS pos,
              count(*) OVER (PARTITION BY model) AS n, avg(y) OVER (PARTITION BY model) AS base FROM ev),
d AS (SELECT DISTINCT model, n, base, dd AS d, floor(n * dd / 10)::BIGINT AS top_n FROM r, range(1, 11) t(dd))
SELECT d.model, d.d::INTEGER AS d, d.top_n,
  CASE WHEN d.top_n > 0 THEN (SELECT sum(y) FROM r WHERE r.model = d.model AND r.pos <= d.top_n) / d.top_n END AS tasa,
  CASE WHEN d.top_n > 0 THEN (SELECT sum(y) FROM r WHERE r.model = d.model AND r.pos <= d.top_n) / d.top_n END
    / (d.base + 1e-9) AS lift
FROM d"""
)
DECILE_TABLE_SQL = evaluation_sql(
    """, e AS (SELECT model, list_sort(list_distinct(list_transform(
            quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]), lambda x: round(x, 9)))) AS ed,
            avg(y) AS base FROM ev GROUP BY model),
b AS (SELECT ev.model, ev.y, ev.score, e.base,
        greatest(1, least(len(ed) - 1, len(list_filter(ed, lambda x: x < round(ev.score, 9)))))::INTEGER AS decil
      FROM ev JOIN e USING (model))
SELECT model, decil, count(*) AS n, avg(y) AS churn_real, avg(score) AS score_medio, avg(y) / (max(base) + 1e-9) AS lift
FROM b GROUP BY model, decil"""
)
CALIBRATION_SQL = evaluation_sql(
    "\nSELECT model, bin, count(*) AS n, avg(y) AS prob_true, avg(score) AS prob_pred FROM (SELECT model, y, score, ("
    + " + ".join(f"(score > {i / 10})::INTEGER" for i in range(1, 10))
    + ") AS bin FROM ev) GROUP BY model, bin"
)
_SWEEP = """
SELECT model, u AS umbral, tp, fp, tn, fn,
  tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall,
  2 * (tp / (tp + fp + 1e-9)) * (tp / (tp + fn + 1e-9)) / ((tp / (tp + fp + 1e-9)) + (tp / (tp + fn + 1e-9)) + 1e-9) AS f1,
  tn / (tn + fp + 1e-9) AS specificity
FROM (
  SELECT model, u, count(*) FILTER (WHERE score >= u AND y = 1) AS tp, count(*) FILTER (WHERE score >= u AND y = 0) AS fp,
         count(*) FILTER (WHERE score < u AND y = 0) AS tn, count(*) FILTER (WHERE score < u AND y = 1) AS fn
  FROM ev, (VALUES {values}) t(u) GROUP BY model, u)"""
THRESHOLD_METRICS_SQL = evaluation_sql(_SWEEP.replace("{values}", ", ".join(f"({u}::DOUBLE)" for u in clf.THRESHOLDS)))
CONFUSION_SQL = evaluation_sql(_SWEEP.replace("{values}", "(0.5::DOUBLE)"))
