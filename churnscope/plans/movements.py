"""Month-to-month movements of accounts: recurring revenue won and lost, and
accounts that change their risk-value quadrant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions import features as fx
from churnscope.operators.quantiles import exact_quantiles
from churnscope.plans.features import CLEAN_ROWS_SQL, with_row_features
from churnscope.plans.scoring import champion_ids
from churnscope.schema import Q_TOP
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.accounts import clean_accounts
from churnscope.sources.catalog import Tables
from churnscope.sources.scores import latest_scores_by_month

ALL_SEGMENTS = "(todos)"
NO_SCORE = "Sin score"
ABSENT = "Ausente"


def month_to_month(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(periodo, cliente_id, antes, ahora): each account's ``columns`` in the
    month before ``periodo`` and in it, null where it has no row.

    ``rows`` holds one row per (cliente_id, snapshot_month). Every row is sent
    to its own month and to the next one, so one shuffle pairs all months.
    """
    order = Window.orderBy("snapshot_month")
    # One row per snapshot month.
    months = rows.select("snapshot_month").distinct().where(F.col("snapshot_month").isNotNull()).select(
        "snapshot_month",
        F.lag("snapshot_month").over(order).alias("_before"),
        F.lead("snapshot_month").over(order).alias("_next"),
    )
    values = F.struct(*columns)
    sides = F.array(
        F.struct(
            F.when(F.col("_before").isNotNull(), F.col("snapshot_month")).alias("periodo"),
            F.when(F.lit(False), values).alias("antes"),
            values.alias("ahora"),
        ),
        F.struct(F.col("_next").alias("periodo"), values.alias("antes"), F.when(F.lit(False), values).alias("ahora")),
    )
    return (
        rows.join(F.broadcast(months), "snapshot_month")
        .select("cliente_id", F.inline(sides))
        .where(F.col("periodo").isNotNull())
        .groupBy("periodo", "cliente_id")
        .agg(F.max("antes").alias("antes"), F.max("ahora").alias("ahora"))
    )


def mrr_movements_of(clean: DataFrame) -> DataFrame:
    """Revenue bridge per month and segment, and over all accounts."""
    rows = clean.select("cliente_id", "snapshot_month", "segmento", fx.mrr().alias("mrr"))
    gone, new = F.col("ahora").isNull(), F.col("antes").isNull()
    a, b = F.coalesce("antes.mrr", F.lit(0.0)), F.coalesce("ahora.mrr", F.lit(0.0))
    moves = month_to_month(rows, ["segmento", "mrr"]).select(
        "periodo",
        F.when(gone, F.col("antes.segmento")).otherwise(F.col("ahora.segmento")).alias("segmento"),
        new.alias("new"),
        gone.alias("gone"),
        a.alias("a"),
        b.alias("b"),
    )
    stays = ~F.col("new") & ~F.col("gone")

    def total(condition, value):
        return F.sum(F.when(condition, value).otherwise(0.0))

    # The overall rows are the months' subtotals, null segments included.
    per = moves.rollup("periodo", "segmento").agg(
        F.grouping("periodo").alias("_all_months"),
        F.grouping("segmento").alias("_all_segments"),
        F.count_if("new").alias("n_nuevos"),
        F.count_if("gone").alias("n_perdidos"),
        F.sum("a").alias("mrr_inicial"),
        total(F.col("new"), F.col("b")).alias("mrr_nuevo"),
        total(stays & (F.col("b") > F.col("a")), F.col("b") - F.col("a")).alias("mrr_expansion"),
        total(stays & (F.col("a") > F.col("b")), F.col("a") - F.col("b")).alias("mrr_contraccion"),
        total(F.col("gone"), F.col("a")).alias("mrr_perdido"),
        F.sum("b").alias("mrr_final"),
    )
    overall = F.col("_all_segments") == 1
    return (
        per.where((F.col("_all_months") == 0) & (overall | F.col("segmento").isNotNull()))
        .withColumn("segmento", F.when(overall, F.lit(ALL_SEGMENTS)).otherwise(F.col("segmento")))
        .withColumn("retencion_neta", F.try_divide(F.col("mrr_final") - F.col("mrr_nuevo"), F.col("mrr_inicial")))
        .drop("_all_months", "_all_segments")
    )


def mrr_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How new, growing, shrinking and lost accounts change recurring revenue each month."""
    return mrr_movements_of(clean_accounts(Tables(spark, tables_dir).raw_accounts()))


def account_states(tables: Tables) -> DataFrame:
    """(cliente_id, snapshot_month, mrr, estado): quadrant of every clean row,
    each month against its own median lifetime value, or ``NO_SCORE``."""
    accounts = with_row_features(clean_accounts(tables.raw_accounts())).select(
        "cliente_id", "snapshot_month", "mrr", "ltv_estimado"
    )
    scores = latest_scores_by_month(tables.score_log(), champion_ids(tables)).select(
        "cliente_id", F.col("month").alias("snapshot_month"), F.col("score").alias("churn_score")
    )
    checkpoint_root(tables.spark)
    rows = accounts.join(scores, ["cliente_id", "snapshot_month"], "left").checkpoint(eager=True)
    scored = rows.where(F.col("churn_score").isNotNull())
    medians = exact_quantiles(scored, ["ltv_estimado"], [0.5], ["snapshot_month"]).select(
        "snapshot_month", F.col("quantile").alias("median")
    )
    state = F.when(F.col("churn_score").isNull(), F.lit(NO_SCORE)).otherwise(
        fx.cuadrante(F.col("churn_score"), F.col("ltv_estimado"), F.col("median"))
    )
    # One median per month.
    return rows.join(F.broadcast(medians), "snapshot_month", "left").select(
        "cliente_id", "snapshot_month", "mrr", state.alias("estado")
    )


def quadrant_migration(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Accounts by quadrant in the month before and in each month.

    Accounts that newly became top priority are written to ``out_path`` (a new
    folder under the work folder by default).
    """
    out_path = out_path or fresh_work_path(spark, "new_top_priority")
    moves = month_to_month(account_states(Tables(spark, tables_dir)), ["estado", "mrr"]).select(
        "periodo",
        "cliente_id",
        F.coalesce("antes.estado", F.lit(ABSENT)).alias("origen"),
        F.coalesce("ahora.estado", F.lit(ABSENT)).alias("destino"),
        F.coalesce("ahora.mrr", "antes.mrr").alias("mrr"),
    )
    moves.where((F.col("destino") == Q_TOP) & (F.col("origen") != Q_TOP)).select(
        "periodo", "cliente_id", "origen"
    ).write.mode("errorifexists").parquet(out_path)
    counts = moves.groupBy("periodo", "origen", "destino").agg(F.count(F.lit(1)).alias("n"), F.sum("mrr").alias("mrr"))
    of_origin = Window.partitionBy("periodo", "origen")
    return counts.withColumn("pct_origen", F.col("n") / F.sum("n").over(of_origin))


# ---- reference SQL (DuckDB) --------------------------------------------------

_STEPS_SQL = """steps AS (
  SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT snapshot_month AS m FROM clean WHERE snapshot_month IS NOT NULL)
)"""

MRR_MOVEMENTS_SQL = f"""WITH {CLEAN_ROWS_SQL}, {_STEPS_SQL},
r AS (SELECT cliente_id, snapshot_month, segmento, plan_precio * num_usuarios AS mrr FROM clean),
cur AS (SELECT s.m AS periodo, r.* FROM r JOIN steps s ON r.snapshot_month = s.m WHERE s.p IS NOT NULL),
prv AS (SELECT s.m AS periodo, r.* FROM r JOIN steps s ON r.snapshot_month = s.p),
j AS (
  SELECT COALESCE(cur.periodo, prv.periodo) AS periodo,
    CASE WHEN cur.periodo IS NULL THEN prv.segmento ELSE cur.segmento END AS segmento,
    prv.periodo IS NULL AS is_new, cur.periodo IS NULL AS is_gone,
    COALESCE(prv.mrr, 0) AS a, COALESCE(cur.mrr, 0) AS b
  FROM cur FULL JOIN prv ON cur.periodo = prv.periodo AND cur.cliente_id IS NOT DISTINCT FROM prv.cliente_id
),
x AS (SELECT * FROM j WHERE segmento IS NOT NULL UNION ALL SELECT * REPLACE ('(todos)' AS segmento) FROM j)
SELECT periodo, segmento, count(*) FILTER (WHERE is_new) AS n_nuevos, count(*) FILTER (WHERE is_gone) AS n_perdidos,
  sum(a) AS mrr_inicial, COALESCE(sum(b) FILTER (WHERE is_new), 0) AS mrr_nuevo,
  COALESCE(sum(b - a) FILTER (WHERE NOT is_new AND NOT is_gone AND b > a), 0) AS mrr_expansion,
  COALESCE(sum(a - b) FILTER (WHERE NOT is_new AND NOT is_gone AND a > b), 0) AS mrr_contraccion,
  COALESCE(sum(a) FILTER (WHERE is_gone), 0) AS mrr_perdido, sum(b) AS mrr_final,
  CASE WHEN sum(a) <> 0 THEN (sum(b) - COALESCE(sum(b) FILTER (WHERE is_new), 0)) / sum(a) END AS retencion_neta
FROM x GROUP BY periodo, segmento"""

QUADRANT_MIGRATION_SQL = f"""WITH {CLEAN_ROWS_SQL}, {_STEPS_SQL},
ms AS (
  SELECT cliente_id, date_trunc('month', scored_at)::DATE AS m, arg_max(score, (scored_at, score_id)) AS score
  FROM score_log
  WHERE model_id IN (SELECT model_id FROM model_registry WHERE role = 'champion') AND score IS NOT NULL
  GROUP BY ALL
),
r AS (
  SELECT c.cliente_id, c.snapshot_month, plan_precio * num_usuarios AS mrr,
    plan_precio * num_usuarios * greatest(tenure_meses, 1) AS ltv, ms.score
  FROM clean c LEFT JOIN ms ON ms.cliente_id = c.cliente_id AND ms.m = c.snapshot_month
),
med AS (SELECT snapshot_month, quantile_cont(ltv, 0.5) AS l FROM r WHERE score IS NOT NULL GROUP BY snapshot_month),
st AS (
  SELECT r.cliente_id, r.snapshot_month, r.mrr,
    CASE WHEN score IS NULL THEN 'Sin score'
         WHEN score >= 0.40 AND ltv >= l THEN 'Máxima Prioridad' WHEN score >= 0.40 THEN 'Intervención Ligera'
         WHEN ltv >= l THEN 'Proteger Relación' ELSE 'Monitoreo Pasivo' END AS estado
  FROM r LEFT JOIN med USING (snapshot_month)
),
cur AS (SELECT s.m AS periodo, st.* FROM st JOIN steps s ON st.snapshot_month = s.m WHERE s.p IS NOT NULL),
prv AS (SELECT s.m AS periodo, st.* FROM st JOIN steps s ON st.snapshot_month = s.p),
j AS (
  SELECT COALESCE(cur.periodo, prv.periodo) AS periodo, COALESCE(prv.estado, 'Ausente') AS origen,
    COALESCE(cur.estado, 'Ausente') AS destino, COALESCE(cur.mrr, prv.mrr) AS mrr
  FROM cur FULL JOIN prv ON cur.periodo = prv.periodo AND cur.cliente_id IS NOT DISTINCT FROM prv.cliente_id
)
SELECT periodo, origen, destino, count(*) AS n, sum(mrr) AS mrr,
  count(*) / sum(count(*)) OVER (PARTITION BY periodo, origen) AS pct_origen
FROM j GROUP BY periodo, origen, destino"""
