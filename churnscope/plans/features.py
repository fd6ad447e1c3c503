"""The monthly feature table and its single-rule views.

``feature_table`` derives every churn feature for the clean rows of one
month in a single projection plus two month-level quantities (the RFM
quintile edges and three maxima). Each of those is a small distributed
aggregate whose few numbers return to the driver and enter the projection as
literals, which keeps the plan flat and the projection in generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions import features as fx
from churnscope.operators.quantiles import by_key, quantile_cut, quantile_cut_many
from churnscope.session import checkpoint_root
from churnscope.sources.accounts import clean_accounts, clean_month, read_raw_accounts, resolve_month


def with_row_features(clean: DataFrame) -> DataFrame:
    """Add every row-local feature column to clean account rows."""
    return clean.select(
        "*",
        fx.rfm_recency().alias("rfm_recency"),
        fx.rfm_frequency().alias("rfm_frequency"),
        fx.mrr().alias("rfm_monetary"),
        fx.mrr().alias("mrr"),
        fx.delta_logins().alias("delta_logins"),
        fx.pct_cambio_logins().alias("pct_cambio_logins"),
        fx.delta_nps().alias("delta_nps"),
        fx.tasa_resolucion().alias("tasa_resolucion"),
        fx.tasa_completacion().alias("tasa_completacion"),
        fx.tickets_sin_resolver().alias("tickets_sin_resolver"),
        fx.friccion_score().alias("friccion_score"),
        fx.profundidad_producto().alias("profundidad_producto"),
        fx.en_periodo_renovacion().alias("en_periodo_renovacion"),
        fx.contrato_vencido().alias("contrato_vencido"),
        fx.ltv_estimado().alias("ltv_estimado"),
        *fx.segment_flags(),
        fx.nps_categoria().alias("nps_categoria"),
    )


def with_rfm_scores(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Quintile scores 1-5 of recency, frequency and monetary value.

    Edges come from all rows of ``df`` (one month); ties share a score and
    coinciding edges are dropped, so a column can have fewer than five.
    """
    keys = keys or []
    scored = quantile_cut_many(
        df,
        {
            "rfm_recency": "rfm_recency_score",
            "rfm_frequency": "rfm_frequency_score",
            "rfm_monetary": "rfm_monetary_score",
        },
        5,
        keys=keys,
    )
    r, f, m = F.col("rfm_recency_score"), F.col("rfm_frequency_score"), F.col("rfm_monetary_score")
    rr, ff, mm = (F.coalesce(x, F.lit(1)).cast("int") for x in (r, f, m))
    return scored.select(
        "*",
        (r + f + m).cast("int").alias("rfm_total"),
        rr.alias("rfm_r"),
        ff.alias("rfm_f"),
        mm.alias("rfm_m"),
        F.concat(rr.cast("string"), ff.cast("string"), mm.cast("string")).alias("rfm_segmento"),
    )


def with_engagement(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Engagement score with maxima taken over all rows of ``df``.

    The three maxima (per key group) are one small aggregate whose values
    come back as literals of the projection.
    """
    keys = keys or []
    maxima = df.groupBy(*keys).agg(
        F.max("rfm_frequency").alias("f"),
        F.max("profundidad_producto").alias("d"),
        F.max("referidos_dados").cast("double").alias("r"),
    ).collect()
    null = F.lit(None).cast("double")
    per_key = {
        tuple(row[k] for k in keys): fx.engagement_score(
            F.lit(row["f"]).cast("double"), F.lit(row["d"]).cast("double"), F.lit(row["r"]).cast("double")
        )
        for row in maxima
    }
    return df.withColumn("engagement_score", by_key(keys, per_key, null))


def feature_table(
    clean_rows: DataFrame, keys: list[str] | None = None, materialize: bool = False, keep_notes: bool = False
) -> DataFrame:
    """All churn features for clean rows; month quantities within ``keys``.

    Pass the rows of one month (``keys`` empty), or several months with
    ``keys=["snapshot_month"]`` to derive each month against its own edges
    and maxima in one job. With ``materialize`` the row-local features are
    checkpointed first (without the free-text notes), so the edge and maxima
    passes and the final projection read one copy instead of re-running the
    dedupe.
    """
    rows = with_row_features(clean_rows)
    if materialize:
        # Free-text notes are not a feature input: left out of the copy so
        # the scan can skip them.
        checkpoint_root(rows.sparkSession)
        rows = (rows if keep_notes else rows.drop("notas")).checkpoint(eager=True)
    rows = with_rfm_scores(rows, keys)
    return with_engagement(rows, keys)


def features_for_month(spark: SparkSession, accounts_path: str, month: dt.date | str | None = None) -> DataFrame:
    """Feature table of month M (default: greatest snapshot month)."""
    raw = read_raw_accounts(spark, accounts_path)
    m = resolve_month(raw, month)
    return feature_table(clean_month(clean_accounts(raw), m))


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write a feature table partitioned by month (dynamic overwrite)."""
    (
        features.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_month")
        .parquet(path)
    )


def rfm_class_rows(features: DataFrame) -> DataFrame:
    """Named RFM class of each account from its three scores."""
    return features.select(
        "cliente_id", fx.rfm_class(F.col("rfm_r"), F.col("rfm_f"), F.col("rfm_m")).alias("rfm_clase")
    )


def quantile_cut_rows(clean_rows: DataFrame, column: str = "rfm_frequency", q: int = 5) -> DataFrame:
    """Quantile bins of one feature column with the number of bins."""
    rows = with_row_features(clean_rows).select("cliente_id", F.col(column).cast("double").alias("value"))
    return quantile_cut(rows, "value", q, out_col="bin", with_n_bins="n_bins").select(
        "cliente_id", "value", "bin", "n_bins"
    )


# ---- reference SQL (DuckDB) --------------------------------------------------
# Common table expressions for the reference statements of the feature and
# scoring queries. ``{month}`` is a scalar SQL expression for month M.

_COUNTS = [
    "tenure_meses", "num_usuarios", "logins_30d", "logins_30d_previos", "features_usados",
    "tickets_soporte", "tickets_resueltos", "nps_actual", "nps_30d_atras", "paginas_visitadas",
    "sesiones_30d", "sesiones_completadas", "api_calls_30d", "dias_sin_login", "dias_renovacion",
    "num_integraciones", "fallos_pago", "degradaciones", "referidos_dados", "churn",
]

CLEAN_ROWS_SQL = (
    """clean AS (
  SELECT cliente_id, snapshot_month, segmento, region,
"""
    + "".join(f"    COALESCE({c}, 0)::BIGINT AS {c},\n" for c in _COUNTS)
    + r"""    CASE WHEN regexp_full_match(regexp_replace(plan_precio, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_replace(plan_precio, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS plan_precio,
    COALESCE(CASE WHEN isnan(tiempo_al_evento) THEN NULL ELSE tiempo_al_evento END, 0.0) AS tiempo_al_evento,
    exported_at, notas
  FROM (SELECT *, row_number() OVER (PARTITION BY cliente_id, snapshot_month ORDER BY exported_at DESC) AS _rn
        FROM accounts) WHERE _rn = 1
)"""
)

ROW_FEATURES_SQL = """f0 AS (
  SELECT *,
    CASE WHEN 1 + dias_sin_login = 0 THEN NULL ELSE 1.0 / (1 + dias_sin_login) END AS rfm_recency,
    CASE WHEN tenure_meses + 1 = 0 THEN NULL ELSE logins_30d / (tenure_meses + 1) END AS rfm_frequency,
    plan_precio * num_usuarios AS rfm_monetary,
    plan_precio * num_usuarios AS mrr,
    logins_30d - logins_30d_previos AS delta_logins,
    CASE WHEN logins_30d_previos + 1 = 0 THEN NULL
         ELSE (logins_30d - logins_30d_previos) / (logins_30d_previos + 1) END AS pct_cambio_logins,
    nps_actual - nps_30d_atras AS delta_nps,
    CASE WHEN tickets_soporte + 1 = 0 THEN NULL ELSE tickets_resueltos / (tickets_soporte + 1) END AS tasa_resolucion,
    CASE WHEN sesiones_30d + 1 = 0 THEN NULL ELSE sesiones_completadas / (sesiones_30d + 1) END AS tasa_completacion,
    tickets_soporte - tickets_resueltos AS tickets_sin_resolver,
    2 * (tickets_soporte - tickets_resueltos) + 3 * fallos_pago + 4 * degradaciones AS friccion_score,
    features_usados / 20 + num_integraciones / 10 + ln(1 + api_calls_30d) / 15 AS profundidad_producto,
    CASE WHEN dias_renovacion BETWEEN -30 AND 60 THEN 1 ELSE 0 END AS en_periodo_renovacion,
    CASE WHEN dias_renovacion < 0 THEN 1 ELSE 0 END AS contrato_vencido,
    plan_precio * num_usuarios * greatest(tenure_meses, 1) AS ltv_estimado,
    CASE WHEN segmento = 'Enterprise' THEN 1 ELSE 0 END AS seg_Enterprise,
    CASE WHEN segmento = 'SMB' THEN 1 ELSE 0 END AS seg_SMB,
    CASE WHEN segmento = 'Startup' THEN 1 ELSE 0 END AS seg_Startup,
    CASE WHEN segmento = 'Individual' THEN 1 ELSE 0 END AS seg_Individual,
    CASE WHEN nps_actual > -1 AND nps_actual <= 6 THEN 'Detractor'
         WHEN nps_actual > 6 AND nps_actual <= 8 THEN 'Pasivo'
         WHEN nps_actual > 8 AND nps_actual <= 10 THEN 'Promotor' END AS nps_categoria
  FROM clean WHERE snapshot_month = {month}
)"""


def _qbin_sql(col: str, edges: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE greatest(1, least(len({edges}) - 1, "
        f"len(list_filter({edges}, lambda e: e < round({col}, 9))))) END::INTEGER"
    )


def _edges_sql(col: str, q: int) -> str:
    probs = ", ".join(str(i / q) for i in range(q + 1))
    return f"list_sort(list_distinct(list_transform(quantile_cont({col}, [{probs}]), lambda e: round(e, 9))))"


FEATURE_TABLE_SQL = (
    ROW_FEATURES_SQL
    + """,
fq AS (
  SELECT """
    + _edges_sql("rfm_recency", 5)
    + " AS e_r, "
    + _edges_sql("rfm_frequency", 5)
    + " AS e_f, "
    + _edges_sql("rfm_monetary", 5)
    + """ AS e_m,
         max(rfm_frequency) AS mx_f, max(profundidad_producto) AS mx_d, max(referidos_dados) AS mx_r
  FROM f0
),
f1 AS (
  SELECT f0.*, """
    + _qbin_sql("f0.rfm_recency", "e_r")
    + " AS rfm_recency_score, "
    + _qbin_sql("f0.rfm_frequency", "e_f")
    + " AS rfm_frequency_score, "
    + _qbin_sql("f0.rfm_monetary", "e_m")
    + """ AS rfm_monetary_score,
    0.25 * f0.rfm_frequency / (mx_f + 1e-6) + 0.20 * f0.tasa_completacion
      + 0.20 * f0.profundidad_producto / (mx_d + 1e-6) + 0.15 * f0.nps_actual / 10
      + 0.10 * f0.referidos_dados / (mx_r + 1e-6) + 0.10 * f0.rfm_recency AS engagement_score
  FROM f0, fq
),
feat AS (
  SELECT *,
    (rfm_recency_score + rfm_frequency_score + rfm_monetary_score)::INTEGER AS rfm_total,
    COALESCE(rfm_recency_score, 1) AS rfm_r,
    COALESCE(rfm_frequency_score, 1) AS rfm_f,
    COALESCE(rfm_monetary_score, 1) AS rfm_m,
    COALESCE(rfm_recency_score, 1)::VARCHAR || COALESCE(rfm_frequency_score, 1)::VARCHAR
      || COALESCE(rfm_monetary_score, 1)::VARCHAR AS rfm_segmento
  FROM f1
)"""
)

LATEST_MONTH_SQL = "(SELECT max(snapshot_month) FROM accounts)"
EARLIEST_MONTH_SQL = "(SELECT min(snapshot_month) FROM accounts)"


def feature_sql(select: str, month: str = LATEST_MONTH_SQL) -> str:
    """Reference statement over the feature table ``feat`` of a month."""
    return f"WITH {CLEAN_ROWS_SQL},\n{FEATURE_TABLE_SQL.replace('{month}', month)}\n{select}"


def row_feature_sql(select: str, month: str = LATEST_MONTH_SQL) -> str:
    """Reference statement over the row-local features ``f0`` of a month."""
    return f"WITH {CLEAN_ROWS_SQL},\n{ROW_FEATURES_SQL.replace('{month}', month)}\n{select}"
