"""Feature statistics of one month: per-feature views of the feature table,
RFM and friction summaries, LTV distribution, churn correlations, box
statistics, histograms, density comparison and exports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators.distribution import box_stats as box_stats_op
from churnscope.operators.distribution import grid_counts, histogram
from churnscope.operators.quantiles import exact_quantiles
from churnscope.plans.features import (
    _edges_sql,
    _qbin_sql,
    feature_sql,
    feature_table,
    row_feature_sql,
    write_feature_table,
    quantile_cut_rows,
    rfm_class_rows,
    with_row_features,
)
from churnscope.plans.scoring import scored_rows
from churnscope.schema import FEATURES, KNOWN_SEGMENTS
from churnscope.sources.accounts import clean_accounts, clean_month, resolve_month
from churnscope.session import fresh_work_path
from churnscope.sources.catalog import Tables
from churnscope.sources.sinks import read_back

FEATURE_EXPORT_COLUMNS = [
    "cliente_id",
    "segmento",
    "region",
    "churn",
    "rfm_total",
    "rfm_segmento",
    "engagement_score",
    "delta_logins",
    "pct_cambio_logins",
    "delta_nps",
    "friccion_score",
    "tasa_resolucion",
    "tasa_completacion",
    "profundidad_producto",
    "ltv_estimado",
    "mrr",
    "en_periodo_renovacion",
    "contrato_vencido",
]


def _clean_month(spark: SparkSession, tables_dir: str, month) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_accounts()
    return clean_month(clean_accounts(raw), resolve_month(raw, month))


def month_features(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return feature_table(_clean_month(spark, tables_dir, month), materialize=True)


def _row_features(spark: SparkSession, tables_dir: str, month) -> DataFrame:
    return with_row_features(_clean_month(spark, tables_dir, month))


# ---- single-rule views ----------------------------------------------------


def fe_rfm_raw(spark, tables_dir, month=None) -> DataFrame:
    return _row_features(spark, tables_dir, month).select(
        "cliente_id", "rfm_recency", "rfm_frequency", "rfm_monetary", "mrr"
    )


def fe_rfm_scores(spark, tables_dir, month=None) -> DataFrame:
    return month_features(spark, tables_dir, month).select(
        "cliente_id", "rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score", "rfm_total"
    )


def fe_rfm_segment(spark, tables_dir, month=None) -> DataFrame:
    return month_features(spark, tables_dir, month).select("cliente_id", "rfm_r", "rfm_f", "rfm_m", "rfm_segmento")


def fe_rfm_class(spark, tables_dir, month=None) -> DataFrame:
    return rfm_class_rows(month_features(spark, tables_dir, month))


def fe_change_signals(spark, tables_dir, month=None) -> DataFrame:
    return _row_features(spark, tables_dir, month).select("cliente_id", "delta_logins", "pct_cambio_logins", "delta_nps")


def fe_friction(spark, tables_dir, month=None) -> DataFrame:
    return _row_features(spark, tables_dir, month).select(
        "cliente_id", "tasa_resolucion", "tasa_completacion", "tickets_sin_resolver", "friccion_score"
    )


def fe_depth(spark, tables_dir, month=None) -> DataFrame:
    return _row_features(spark, tables_dir, month).select("cliente_id", "profundidad_producto")


def fe_contract(spark, tables_dir, month=None) -> DataFrame:
    return _row_features(spark, tables_dir, month).select("cliente_id", "en_periodo_renovacion", "contrato_vencido")


def fe_engagement(spark, tables_dir, month=None) -> DataFrame:
    return month_features(spark, tables_dir, month).select("cliente_id", "engagement_score")


def fe_ltv(spark, tables_dir, month=None) -> DataFrame:
    return _row_features(spark, tables_dir, month).select("cliente_id", "ltv_estimado", "mrr")


def fe_onehot(spark, tables_dir, month=None) -> DataFrame:
    return _row_features(spark, tables_dir, month).select("cliente_id", *[f"seg_{s}" for s in KNOWN_SEGMENTS])


def fe_nps_category(spark, tables_dir, month=None) -> DataFrame:
    return _row_features(spark, tables_dir, month).select("cliente_id", "nps_categoria")


def quantile_cut(spark, tables_dir, month=None, column: str = "rfm_frequency", q: int = 5) -> DataFrame:
    return quantile_cut_rows(_clean_month(spark, tables_dir, month), column, q)


FEATURE_TABLE_COLUMNS = [
    "cliente_id",
    "snapshot_month",
    "rfm_total",
    "rfm_segmento",
    "engagement_score",
    "friccion_score",
    "profundidad_producto",
    "ltv_estimado",
    "mrr",
    "nps_categoria",
]


def build_feature_table(spark, tables_dir, month=None, out_path: str | None = None) -> DataFrame:
    """Write the full feature table of month M (every clean and derived
    column) partitioned by month, and return its headline columns read back
    from the month's partition."""
    raw = Tables(spark, tables_dir).raw_accounts()
    m = resolve_month(raw, month)
    feats = feature_table(clean_month(clean_accounts(raw), m), materialize=True, keep_notes=True)
    out_path = out_path or fresh_work_path(spark, "features")
    write_feature_table(feats, out_path)
    return read_back(feats, out_path).where(F.col("snapshot_month") == F.lit(m)).select(*FEATURE_TABLE_COLUMNS)


def feature_export_of(feats: DataFrame) -> DataFrame:
    return feats.select(*[c for c in FEATURE_EXPORT_COLUMNS if c in feats.columns])


def feature_export(spark, tables_dir, month=None, out_path: str | None = None) -> DataFrame:
    """Write the analyst's feature columns of month M to a folder and return
    them read back."""
    out_path = out_path or fresh_work_path(spark, "feature_export")
    feature_export_of(month_features(spark, tables_dir, month)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# ---- summaries --------------------------------------------------------------


def rfm_by_segment_of(feats: DataFrame) -> DataFrame:
    cols = ["rfm_total", "rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score"]
    return (
        feats.where(F.col("segmento").isNotNull())
        .groupBy("segmento")
        .agg(*[F.bround(F.avg(c), 2).alias(c) for c in cols])
    )


def rfm_by_segment(spark, tables_dir, month=None) -> DataFrame:
    return rfm_by_segment_of(month_features(spark, tables_dir, month))


def rfm_heatmap(spark, tables_dir, month=None) -> DataFrame:
    feats = month_features(spark, tables_dir, month)
    return (
        feats.where(F.col("segmento").isNotNull() & F.col("rfm_total").isNotNull())
        .groupBy("segmento", "rfm_total")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _friction_means(feats: DataFrame, key: str) -> DataFrame:
    return (
        feats.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.bround(F.avg("friccion_score"), 3).alias("friccion_score"),
            F.bround(F.avg("tasa_resolucion"), 3).alias("tasa_resolucion"),
            F.bround(F.avg("tickets_sin_resolver"), 3).alias("tickets_sin_resolver"),
        )
    )


def friction_by_segment(spark, tables_dir, month=None) -> DataFrame:
    return _friction_means(_row_features(spark, tables_dir, month), "segmento")


def friction_by_region_of(rows: DataFrame) -> DataFrame:
    means = _friction_means(rows, "region")
    # One row per region after aggregation: a small, unpartitioned window.
    w = Window.orderBy(F.col("friccion_score").desc(), F.col("region").asc())
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def friction_by_region(spark, tables_dir, month=None) -> DataFrame:
    return friction_by_region_of(_row_features(spark, tables_dir, month))


def ltv_describe(spark, tables_dir, month=None) -> DataFrame:
    rows = _row_features(spark, tables_dir, month).where(F.col("segmento").isNotNull())
    basic = rows.groupBy("segmento").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("ltv_estimado").alias("mean"),
        F.stddev_samp("ltv_estimado").alias("std"),
        F.min("ltv_estimado").alias("min"),
        F.max("ltv_estimado").alias("max"),
    )
    q = exact_quantiles(rows, ["ltv_estimado"], [0.25, 0.5, 0.75], ["segmento"])
    quart = q.groupBy("segmento").agg(
        *[F.max(F.when(F.col("i") == i, F.col("quantile"))).alias(name) for i, name in enumerate(["p25", "p50", "p75"])]
    )
    out = basic.join(quart, "segmento", "left")
    return out.select(
        "segmento",
        "count",
        *[F.bround(c, 0).alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
    )


CORRELATION_VARIABLES = ["delta_logins", "pct_cambio_logins", "delta_nps", "dias_sin_login", "logins_30d", "nps_actual"]


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; null if either has no
    spread there."""
    both = x.isNotNull() & y.isNotNull()
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y)))


def churn_correlation(spark, tables_dir, month=None) -> DataFrame:
    rows = _row_features(spark, tables_dir, month)
    wide = rows.agg(*[correlation(F.col(v).cast("double"), F.col("churn").cast("double")).alias(v) for v in CORRELATION_VARIABLES])
    long = wide.select(
        F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("correlacion")) for v in CORRELATION_VARIABLES]))
    )
    # Six rows: a small, unpartitioned window.
    w = Window.orderBy(F.col("correlacion").asc_nulls_last(), F.col("variable").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


BOX_PAIRS = [
    ("delta_logins", "churn"),
    ("pct_cambio_logins", "churn"),
    ("delta_nps", "churn"),
    ("profundidad_producto", "segmento"),
]


def box_stats(spark, tables_dir, month=None) -> DataFrame:
    rows = _row_features(spark, tables_dir, month)
    pairs = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.col(g).cast("string").alias("grupo"),
                F.col(v).cast("double").alias("value"),
            )
            for v, g in BOX_PAIRS
        ]
    )
    long = rows.select(F.inline(pairs)).where(F.col("grupo").isNotNull())
    return box_stats_op(long, ["variable", "grupo"])


def score_histogram(spark, tables_dir, month=None, column: str = "churn_score", bins: int = 30,
                    group: str = "churn") -> DataFrame:
    scored = scored_rows(Tables(spark, tables_dir), month, [column, group])
    return histogram(scored, column, bins, group=group)


def feature_density(spark, tables_dir, reference_month=None, month=None, column: str = "dias_sin_login",
                    bins: int = 25) -> DataFrame:
    """Reference month against month M on common equal-width bins."""
    if column not in FEATURES:
        raise ValueError(f"{column} is not a model feature")
    raw = Tables(spark, tables_dir).raw_accounts()
    r = resolve_month(raw, reference_month, default="earliest")
    m = resolve_month(raw, month)
    clean = clean_accounts(raw).where(F.col("snapshot_month").isin([r, m]))
    feats = feature_table(clean, keys=["snapshot_month"], materialize=True)
    # The same month can be both samples (R = M); each row joins the samples it belongs to.
    tagged = feats.select("snapshot_month", F.col(column).cast("double").alias("v"))
    samples = tagged.where(F.col("snapshot_month") == F.lit(r)).select(F.lit("referencia").alias("sample"), "v").unionByName(
        tagged.where(F.col("snapshot_month") == F.lit(m)).select(F.lit("periodo").alias("sample"), "v")
    )
    return histogram(samples, "v", bins, group="sample", group_alias="sample")


def scatter_grid(spark, tables_dir, month=None, bx: int = 50, by: int = 50) -> DataFrame:
    scored = scored_rows(Tables(spark, tables_dir), month)
    return grid_counts(scored, "ltv_estimado", "churn_score", bx, by, "cuadrante")


FEATURE_SCATTER_PAIRS = [("tasa_resolucion", "tasa_completacion"), ("profundidad_producto", "engagement_score")]


def feature_scatter_of(features: DataFrame, bins: int = 50) -> DataFrame:
    """Accounts on a grid of each pair of features, by churn. Rows without one
    of the two values are left out, also of the axis limits."""
    grids = [
        grid_counts(features.where(F.col(x).isNotNull() & F.col(y).isNotNull()), x, y, bins, bins, "churn").select(
            F.lit(x).alias("eje_x"), F.lit(y).alias("eje_y"), "churn", "bx", "by", "n", "x_medio", "y_medio"
        )
        for x, y in FEATURE_SCATTER_PAIRS
    ]
    return reduce(DataFrame.unionByName, grids)


def feature_scatter(spark, tables_dir, month=None) -> DataFrame:
    return feature_scatter_of(month_features(spark, tables_dir, month))


# ---- reference SQL (DuckDB) --------------------------------------------------

FE_RFM_RAW_SQL = row_feature_sql("SELECT cliente_id, rfm_recency, rfm_frequency, rfm_monetary, mrr FROM f0")
FE_RFM_SCORES_SQL = feature_sql(
    "SELECT cliente_id, rfm_recency_score, rfm_frequency_score, rfm_monetary_score, rfm_total FROM feat"
)
FE_RFM_SEGMENT_SQL = feature_sql("SELECT cliente_id, rfm_r, rfm_f, rfm_m, rfm_segmento FROM feat")
FE_RFM_CLASS_SQL = feature_sql(
    """SELECT cliente_id,
  CASE WHEN rfm_r >= 4 AND rfm_f >= 4 AND rfm_m >= 4 THEN 'VIP'
       WHEN rfm_r >= 4 AND rfm_f >= 4 THEN 'Fiel activo'
       WHEN rfm_r >= 4 THEN 'Reciente'
       WHEN rfm_m >= 4 THEN 'Ballena'
       WHEN rfm_r >= 3 THEN 'En riesgo'
       WHEN rfm_r <= 2 AND rfm_f <= 2 THEN 'Dormido'
       ELSE 'Perdido' END AS rfm_clase
FROM feat"""
)
FE_CHANGE_SIGNALS_SQL = row_feature_sql("SELECT cliente_id, delta_logins, pct_cambio_logins, delta_nps FROM f0")
FE_FRICTION_SQL = row_feature_sql(
    "SELECT cliente_id, tasa_resolucion, tasa_completacion, tickets_sin_resolver, friccion_score FROM f0"
)
FE_DEPTH_SQL = row_feature_sql("SELECT cliente_id, profundidad_producto FROM f0")
FE_CONTRACT_SQL = row_feature_sql("SELECT cliente_id, en_periodo_renovacion, contrato_vencido FROM f0")
FE_ENGAGEMENT_SQL = feature_sql("SELECT cliente_id, engagement_score FROM feat")
FE_LTV_SQL = row_feature_sql("SELECT cliente_id, ltv_estimado, mrr FROM f0")
FE_ONEHOT_SQL = row_feature_sql("SELECT cliente_id, seg_Enterprise, seg_SMB, seg_Startup, seg_Individual FROM f0")
FE_NPS_CATEGORY_SQL = row_feature_sql("SELECT cliente_id, nps_categoria FROM f0")
QUANTILE_CUT_SQL = row_feature_sql(
    "SELECT cliente_id, rfm_frequency AS value, "
    + _qbin_sql("rfm_frequency", "e")
    + " AS bin, greatest(len(e) - 1, 1)::INTEGER AS n_bins FROM f0, (SELECT "
    + _edges_sql("rfm_frequency", 5)
    + " AS e FROM f0)"
)
BUILD_FEATURE_TABLE_SQL = feature_sql(
    "SELECT cliente_id, snapshot_month, rfm_total, rfm_segmento, engagement_score, friccion_score, "
    "profundidad_producto, ltv_estimado, mrr, nps_categoria FROM feat"
)
FEATURE_EXPORT_SQL = feature_sql(f"SELECT {', '.join(FEATURE_EXPORT_COLUMNS)} FROM feat")
RFM_BY_SEGMENT_SQL = feature_sql(
    """SELECT segmento, round_even(avg(rfm_total), 2) AS rfm_total,
  round_even(avg(rfm_recency_score), 2) AS rfm_recency_score,
  round_even(avg(rfm_frequency_score), 2) AS rfm_frequency_score,
  round_even(avg(rfm_monetary_score), 2) AS rfm_monetary_score
FROM feat WHERE segmento IS NOT NULL GROUP BY segmento"""
)
RFM_HEATMAP_SQL = feature_sql(
    "SELECT segmento, rfm_total, count(*) AS n FROM feat "
    "WHERE segmento IS NOT NULL AND rfm_total IS NOT NULL GROUP BY segmento, rfm_total"
)
_FRICTION_MEANS = """round_even(avg(friccion_score), 3) AS friccion_score,
  round_even(avg(tasa_resolucion), 3) AS tasa_resolucion,
  round_even(avg(tickets_sin_resolver), 3) AS tickets_sin_resolver"""
FRICTION_BY_SEGMENT_SQL = row_feature_sql(
    f"SELECT segmento, {_FRICTION_MEANS} FROM f0 WHERE segmento IS NOT NULL GROUP BY segmento"
)
FRICTION_BY_REGION_SQL = row_feature_sql(
    f"""SELECT *, row_number() OVER (ORDER BY friccion_score DESC, region ASC)::INTEGER AS rank FROM (
  SELECT region, {_FRICTION_MEANS} FROM f0 WHERE region IS NOT NULL GROUP BY region)"""
)
LTV_DESCRIBE_SQL = row_feature_sql(
    """SELECT segmento, count(*) AS count, round_even(avg(ltv_estimado), 0) AS mean,
  round_even(stddev_samp(ltv_estimado), 0) AS std, round_even(min(ltv_estimado), 0) AS min,
  round_even(quantile_cont(ltv_estimado, 0.25), 0) AS p25, round_even(quantile_cont(ltv_estimado, 0.5), 0) AS p50,
  round_even(quantile_cont(ltv_estimado, 0.75), 0) AS p75, round_even(max(ltv_estimado), 0) AS max
FROM f0 WHERE segmento IS NOT NULL GROUP BY segmento"""
)
CHURN_CORRELATION_SQL = row_feature_sql(
    "SELECT variable, correlacion, row_number() OVER (ORDER BY correlacion ASC NULLS LAST, variable ASC)::INTEGER AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{v}' AS variable, CASE WHEN var_pop({v}) FILTER (WHERE churn IS NOT NULL) = 0 "
        f"OR var_pop(churn) FILTER (WHERE {v} IS NOT NULL) = 0 THEN NULL ELSE corr({v}, churn) END AS correlacion FROM f0"
        for v in CORRELATION_VARIABLES
    )
    + ")"
)
BOX_STATS_SQL = row_feature_sql(
    """, longv AS (
  """
    + " UNION ALL ".join(
        f"SELECT '{v}' AS variable, CAST({g} AS VARCHAR) AS grupo, CAST({v} AS DOUBLE) AS value FROM f0 "
        f"WHERE {g} IS NOT NULL AND {v} IS NOT NULL"
        for v, g in BOX_PAIRS
    )
    + """
), qs AS (
  SELECT variable, grupo, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS mediana,
         quantile_cont(value, 0.75) AS q3 FROM longv GROUP BY variable, grupo
)
SELECT l.variable, l.grupo, count(*) AS n, q1, mediana, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS bigote_inf,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS bigote_sup,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_atipicos
FROM longv l JOIN qs USING (variable, grupo) GROUP BY l.variable, l.grupo, q1, mediana, q3"""
)
