"""Production scores attached to accounts: the scored table and the
labelled evaluation rows every model-quality report reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions import features as fx
from churnscope.operators.quantiles import bin_from_edges, distinct_edges, exact_quantiles, quantile_edges
from churnscope.plans.features import (
    CLEAN_ROWS_SQL,
    FEATURE_TABLE_SQL,
    LATEST_MONTH_SQL,
    _edges_sql,
    _qbin_sql,
    feature_table,
    with_row_features,
)
from churnscope.sources.accounts import clean_accounts, clean_month, resolve_month
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.catalog import Tables
from churnscope.sources.scores import latest_scores, models_by_role
from churnscope.sources.sinks import read_back

SCORED_COLUMNS = [
    "cliente_id",
    "segmento",
    "region",
    "churn",
    "ltv_estimado",
    "mrr",
    "churn_score",
    "cuadrante",
    "decil_riesgo",
    "mrr_en_riesgo",
]


def champion_ids(tables: Tables) -> list[int]:
    return [mid for mid, (role, _) in models_by_role(tables.registry(), ["champion"]).items()]


def with_quadrant_and_decile(scored: DataFrame) -> DataFrame:
    """Quadrant, risk decile and money at risk from churn_score and LTV.

    The LTV median (mean of the two middle values when the count is even)
    and the decile edges of churn_score are month-level quantities over the
    rows given; both come from one quantile pass.
    """
    probs = [i / 10 for i in range(11)]
    qs = exact_quantiles(scored, ["ltv_estimado", "churn_score"], probs).collect()
    median_value = next((r["quantile"] for r in qs if r["column"] == "ltv_estimado" and r["i"] == 5), None)
    edges = distinct_edges([(r["i"], r["quantile"]) for r in qs if r["column"] == "churn_score"])
    median = F.lit(median_value).cast("double")
    return scored.select(
        "*",
        fx.cuadrante(F.col("churn_score"), F.col("ltv_estimado"), median).alias("cuadrante"),
        _decile(edges).alias("decil_riesgo"),
        (F.col("mrr") * F.col("churn_score")).alias("mrr_en_riesgo"),
    )


def _decile(edges: list[float] | None) -> Column:
    return bin_from_edges(F.col("churn_score").cast("double"), edges) if edges else F.lit(None).cast("int")


def _with_scores(tables: Tables, accounts: DataFrame, month: dt.date) -> DataFrame:
    """Accounts with a champion score in ``month``, as one checkpointed copy
    that the quantile pass and the final projection both read."""
    checkpoint_root(tables.spark)
    scores = latest_scores(tables.score_log(), champion_ids(tables), month).select(
        "cliente_id", F.col("score").alias("churn_score")
    )
    return accounts.join(scores, "cliente_id", "inner").checkpoint(eager=True)


def scored_features(tables: Tables, month: dt.date | str | None = None) -> DataFrame:
    """Feature rows of month M with the champion's production score.

    Accounts without a champion score in M are left out. Carries every
    feature column plus churn_score, cuadrante, decil_riesgo and
    mrr_en_riesgo. Jobs that need only a few columns use :func:`scored_rows`.
    """
    raw = tables.raw_accounts()
    m = resolve_month(raw, month)
    feats = feature_table(clean_month(clean_accounts(raw), m), materialize=True)
    return with_quadrant_and_decile(_with_scores(tables, feats, m))


def scored_rows(tables: Tables, month: dt.date | str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Scored accounts of month M with ``SCORED_COLUMNS`` and the ``extra`` ones.

    Same rows as :func:`scored_features`. Columns that follow from an account's
    own row need no pass over the month, and only the named ones are read and
    kept; RFM scores and engagement do, so naming one of them computes the
    whole feature table.
    """
    raw = tables.raw_accounts()
    m = resolve_month(raw, month)
    local = with_row_features(clean_month(clean_accounts(raw), m))
    wanted = list(dict.fromkeys([*SCORED_COLUMNS, *extra]))
    derived = ["churn_score", "cuadrante", "decil_riesgo", "mrr_en_riesgo"]
    inputs = [c for c in wanted if c not in derived]
    if not set(inputs) <= set(local.columns):
        return scored_features(tables, m).select(*wanted)
    return with_quadrant_and_decile(_with_scores(tables, local.select(*inputs), m)).select(*wanted)


def scored_accounts(spark: SparkSession, tables_dir: str, month: dt.date | str | None = None,
                    out_path: str | None = None) -> DataFrame:
    """Write the scored table of month M (one row per account with a champion
    score) partitioned by region, and return it read back."""
    out_path = out_path or fresh_work_path(spark, "scored_accounts")
    scored = scored_rows(Tables(spark, tables_dir), month)
    write_scored_accounts(scored, out_path)
    return read_back(scored, out_path)


def write_scored_accounts(scored: DataFrame, path: str) -> None:
    """Write the scored table partitioned by region (``region_folder``, for
    filters that skip folders). Folder names don't keep every text apart, so the
    files hold the region too."""
    scored.withColumn("region_folder", F.col("region")).write.mode("overwrite").partitionBy("region_folder").parquet(path)


def risk_deciles_of(tables: Tables, month: dt.date | str | None = None, approximate: bool = False) -> DataFrame:
    """Risk decile 1 (lowest) to 10 of each account with a champion score."""
    raw = tables.raw_accounts()
    m = resolve_month(raw, month)
    scored = _with_scores(tables, clean_month(clean_accounts(raw), m).select("cliente_id"), m)
    edges = quantile_edges(scored, ["churn_score"], 10, approximate=approximate).get((), {}).get("churn_score")
    return scored.select("cliente_id", "churn_score", _decile(edges).alias("decil_riesgo"))


def risk_deciles(spark: SparkSession, tables_dir: str, month: dt.date | str | None = None) -> DataFrame:
    """Risk deciles from exact quantile edges."""
    return risk_deciles_of(Tables(spark, tables_dir), month)


def approx_risk_deciles(spark: SparkSession, tables_dir: str, month: dt.date | str | None = None) -> DataFrame:
    """Risk deciles from approximate quantile edges (rank error <= n / 10000)."""
    return risk_deciles_of(Tables(spark, tables_dir), month, approximate=True)


def evaluation_rows_for(tables: Tables, month: dt.date | str | None = None) -> DataFrame:
    """Labelled production scores of month M: (cliente_id, model, y, score).

    One row per clean account of M and per champion or challenger model that
    scored it in M; ``model`` is the registry role.
    """
    raw = tables.raw_accounts()
    m = resolve_month(raw, month)
    roles = models_by_role(tables.registry(), ["champion", "challenger"])
    labels = clean_month(clean_accounts(raw), m).select("cliente_id", F.col("churn").alias("y"))
    scores = latest_scores(tables.score_log(), list(roles), m)
    role_of = F.create_map(*[x for mid, (role, _) in roles.items() for x in (F.lit(mid), F.lit(role))]) if roles else None
    model = role_of[F.col("model_id")] if role_of is not None else F.lit(None).cast("string")
    return labels.join(scores, "cliente_id", "inner").select(
        "cliente_id", model.alias("model"), "y", "score"
    )


def evaluation_rows(spark: SparkSession, tables_dir: str, month: dt.date | str | None = None) -> DataFrame:
    return evaluation_rows_for(Tables(spark, tables_dir), month)


# ---- reference SQL (DuckDB) --------------------------------------------------

SCORED_ROWS_SQL = (
    """,
champ_scores AS (
  SELECT cliente_id, score AS churn_score FROM (
    SELECT cliente_id, score,
           row_number() OVER (PARTITION BY cliente_id, model_id ORDER BY scored_at DESC, score_id DESC) AS _rn
    FROM score_log
    WHERE model_id IN (SELECT model_id FROM model_registry WHERE role = 'champion')
      AND score IS NOT NULL AND date_trunc('month', scored_at) = {month}
  ) WHERE _rn = 1
),
s0 AS (SELECT feat.*, champ_scores.churn_score FROM feat JOIN champ_scores USING (cliente_id)),
sq AS (SELECT quantile_cont(ltv_estimado, 0.5) AS ltv_median, """
    + _edges_sql("churn_score", 10)
    + """ AS e_d FROM s0),
scored AS (
  SELECT s0.*,
    CASE WHEN s0.churn_score >= 0.40 AND s0.ltv_estimado >= ltv_median THEN 'Máxima Prioridad'
         WHEN s0.churn_score >= 0.40 THEN 'Intervención Ligera'
         WHEN s0.ltv_estimado >= ltv_median THEN 'Proteger Relación'
         ELSE 'Monitoreo Pasivo' END AS cuadrante,
    """
    + _qbin_sql("s0.churn_score", "e_d")
    + """ AS decil_riesgo,
    s0.mrr * s0.churn_score AS mrr_en_riesgo
  FROM s0, sq
)"""
)

EVALUATION_ROWS_SQL = """,
roles AS (SELECT model_id, role FROM model_registry WHERE role IN ('champion', 'challenger')),
picked AS (
  SELECT cliente_id, model_id, score FROM (
    SELECT cliente_id, model_id, score,
           row_number() OVER (PARTITION BY cliente_id, model_id ORDER BY scored_at DESC, score_id DESC) AS _rn
    FROM score_log
    WHERE model_id IN (SELECT model_id FROM roles) AND score IS NOT NULL
      AND date_trunc('month', scored_at) = {month}
  ) WHERE _rn = 1
),
ev AS (
  SELECT c.cliente_id, roles.role AS model, c.churn AS y, picked.score
  FROM clean c JOIN picked USING (cliente_id) JOIN roles USING (model_id)
  WHERE c.snapshot_month = {month}
)"""


def scored_sql(select: str, month: str = LATEST_MONTH_SQL) -> str:
    """Reference statement over the scored rows ``scored`` of a month."""
    body = FEATURE_TABLE_SQL + SCORED_ROWS_SQL
    return f"WITH {CLEAN_ROWS_SQL},\n{body.replace('{month}', month)}\n{select}"


def evaluation_sql(select: str, month: str = LATEST_MONTH_SQL) -> str:
    """Reference statement over the evaluation rows ``ev`` of a month."""
    return f"WITH {CLEAN_ROWS_SQL}{EVALUATION_ROWS_SQL.replace('{month}', month)}\n{select}"


SCORED_ACCOUNTS_SQL = scored_sql(
    "SELECT cliente_id, segmento, region, churn, ltv_estimado, mrr, churn_score, cuadrante, decil_riesgo, mrr_en_riesgo FROM scored"
)
RISK_DECILES_SQL = scored_sql("SELECT cliente_id, churn_score, decil_riesgo FROM scored")
EVALUATION_ROWS_REFERENCE_SQL = evaluation_sql("SELECT cliente_id, model, y, score FROM ev")
