"""Survival curves of accounts and the observed effect of retention campaigns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.significance import normal_p_value
from churnscope.operators.survival import cox_model, kaplan_meier, log_rank, survival_at
from churnscope.plans.feature_stats import CORRELATION_VARIABLES
from churnscope.plans.features import CLEAN_ROWS_SQL, LATEST_MONTH_SQL, with_row_features
from churnscope.plans.scoring import scored_rows, scored_sql
from churnscope.sources.accounts import clean_accounts, clean_month, resolve_month
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.catalog import Tables

HORIZONS = [30, 60, 90, 180, 365]
MIN_GROUP_ROWS = 10
ALL_SEGMENTS = "(todos)"


def _clean_month(spark: SparkSession, tables_dir: str, month) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_accounts()
    return clean_month(clean_accounts(raw), resolve_month(raw, month))


def km_curve(rows: DataFrame) -> DataFrame:
    return kaplan_meier(rows, "tiempo_al_evento", "churn")


def km_global(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Kaplan-Meier curve of all clean accounts of month M."""
    return km_curve(_clean_month(spark, tables_dir, month))


def km_by_group_of(rows: DataFrame, group: str) -> DataFrame:
    """Curves per group value (as stored) for groups with at least 10 rows.

    Group sizes come from the counts per group and time, so no account row
    is shuffled on a group value."""
    keyed = rows.where(F.col(group).isNotNull()).withColumn("grupo", F.col(group).cast("string"))
    return kaplan_meier(keyed, "tiempo_al_evento", "churn", ["grupo"], min_rows=MIN_GROUP_ROWS)


def km_by_group(spark: SparkSession, tables_dir: str, month=None, group: str = "segmento") -> DataFrame:
    """Curves per segmento, region or cuadrante over the scored accounts."""
    if group not in ("segmento", "region", "cuadrante"):
        raise ValueError("group must be segmento, region or cuadrante")
    return km_by_group_of(scored_rows(Tables(spark, tables_dir), month, ["tiempo_al_evento"]), group)


def km_horizons_of(rows: DataFrame) -> DataFrame:
    return survival_at(km_curve(rows), HORIZONS).select(
        F.col("horizonte").cast("int").alias("horizonte"), "t_evento", "supervivencia"
    )


def km_horizons(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Survival at 30, 60, 90, 180 and 365 days from the global curve."""
    return km_horizons_of(_clean_month(spark, tables_dir, month))


def km_90d_by_segment_of(rows: DataFrame) -> DataFrame:
    seg = rows.where(F.col("segmento").isNotNull())
    curve = kaplan_meier(seg, "tiempo_al_evento", "churn", ["segmento"])
    at90 = survival_at(curve, [90], ["segmento"], past_end="last").select(
        "segmento", F.col("supervivencia").alias("supervivencia_90d")
    )
    sizes = seg.groupBy("segmento").agg(F.count(F.lit(1)).alias("n"))
    return at90.join(sizes, "segmento")


def km_90d_by_segment(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return km_90d_by_segment_of(_clean_month(spark, tables_dir, month))


def logrank_test(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Which customer segments of month M differ in survival, pair by pair."""
    checkpoint_root(spark)
    return log_rank(_clean_month(spark, tables_dir, month), "tiempo_al_evento", "churn", "segmento", min_rows=MIN_GROUP_ROWS)


def cox_hazards_of(features: DataFrame, variables: Sequence[str], days_covered: float | None = None) -> DataFrame:
    """Hazard ratio of each variable per standard deviation, censoring respected.
    Rows of several months each cover the ``days_covered`` days up to their time.

    Variables without spread are left out. All figures are null where the model
    has no single finite maximum."""
    values = [F.coalesce(F.col(v).cast("double"), F.lit(0.0)) for v in variables]
    stats = features.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    means, spreads = stats[: len(variables)], stats[len(variables) :]
    used = [i for i in range(len(variables)) if spreads[i]]
    schema = "variable string, coef double, hazard_ratio double, error_std double, z double"
    if not used:
        return features.sparkSession.createDataFrame([], schema).select("variable", "coef", "hazard_ratio", "error_std", F.col("z").alias("p_valor"))
    rows = features.select(
        F.col("tiempo_al_evento").cast("double").alias("t"),
        F.when(F.col("churn") == 1, 1).otherwise(0).alias("event"),
        F.array(*[(values[i] - means[i]) / spreads[i] for i in used]).alias("x"),
    ).checkpoint()
    fitted = cox_model(rows, len(used), days_covered)
    names = [variables[i] for i in used]
    if fitted is None:
        table = [(name, None, None, None, None) for name in names]
    else:
        table = [(name, float(b), math.exp(b), float(e), float(b / e)) for name, b, e in zip(names, *fitted)]
    return features.sparkSession.createDataFrame(table, schema).select(
        "variable", "coef", "hazard_ratio", "error_std", F.bround(normal_p_value(F.col("z")), 4).alias("p_valor")
    )


def cox_hazards(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """How strongly each change and activity signal speeds up churn."""
    checkpoint_root(spark)
    return cox_hazards_of(with_row_features(_clean_month(spark, tables_dir, month)), CORRELATION_VARIABLES)


def assigned_accounts(tables: Tables) -> DataFrame:
    """One row per (campaign, account) with a single arm.

    Repeated assignment rows count once; an account whose assignments to one
    campaign disagree on arm is left out. The assignment month is that of the
    first assignment.
    """
    camp = tables.campaigns().dropDuplicates(["assignment_id"])
    per = camp.groupBy("campaign", "cliente_id").agg(
        F.countDistinct("arm").alias("_arms"),
        F.first("arm").alias("arm"),
        F.min("assigned_at").alias("assigned_at"),
    )
    return per.where(F.col("_arms") == 1).select(
        "campaign", "cliente_id", "arm", F.trunc("assigned_at", "month").alias("assigned_month")
    )


def campaign_outcomes(tables: Tables) -> DataFrame:
    """Assigned accounts with their segment in the assignment month and the
    outcome (a churn row in that month or later).

    Each account's last churn month is one grouped pass over the clean rows,
    so the outcome is a key join rather than a search over months.
    """
    clean = clean_accounts(tables.raw_accounts())
    last_churn = clean.where(F.col("churn") == 1).groupBy("cliente_id").agg(
        F.max("snapshot_month").alias("_last_churn")
    )
    month_rows = clean.select("cliente_id", F.col("snapshot_month").alias("assigned_month"), "segmento")
    a = assigned_accounts(tables)
    return (
        a.join(month_rows, ["cliente_id", "assigned_month"], "inner")
        .join(last_churn, "cliente_id", "left")
        .select(
            "campaign",
            "cliente_id",
            "arm",
            "assigned_month",
            "segmento",
            F.coalesce((F.col("_last_churn") >= F.col("assigned_month")).cast("int"), F.lit(0)).alias("y"),
        )
    )


def campaign_effect_of(outcomes: DataFrame) -> DataFrame:
    """Churn by arm per (campaign, segment) and per campaign overall.

    One rollup pass computes both levels; ``grouping`` tells the campaign
    total apart from a null segment, which only counts in the total.
    """
    treat = F.col("arm") == "tratamiento"
    ctrl = F.col("arm") == "control"
    agg = outcomes.rollup("campaign", "segmento").agg(
        F.count_if(treat).alias("n_tratamiento"),
        F.count_if(ctrl).alias("n_control"),
        F.avg(F.when(treat, F.col("y"))).alias("churn_tratamiento"),
        F.avg(F.when(ctrl, F.col("y"))).alias("churn_control"),
        F.grouping("campaign").alias("_gc"),
        F.grouping("segmento").alias("_gs"),
    )
    kept = agg.where((F.col("_gc") == 0) & ((F.col("_gs") == 1) | F.col("segmento").isNotNull()))
    return kept.select(
        "campaign",
        F.when(F.col("_gs") == 1, F.lit(ALL_SEGMENTS)).otherwise(F.col("segmento")).alias("segmento"),
        "n_tratamiento",
        "n_control",
        "churn_tratamiento",
        "churn_control",
        (F.col("churn_control") - F.col("churn_tratamiento")).alias("efecto"),
    )


def campaign_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_effect_of(campaign_outcomes(Tables(spark, tables_dir)))


def retention_cohorts_of(clean: DataFrame) -> DataFrame:
    """Share of each first-month cohort still present in every later month.

    The cohort of an account is the first snapshot month it appears in;
    accounts stop appearing after the month they churn, so presence is
    retention. Two grouped passes and one key join, no per-account state.
    """
    present = clean.select("cliente_id", F.col("snapshot_month").alias("month")).distinct()
    cohorts = present.groupBy("cliente_id").agg(F.min("month").alias("cohort"))
    active = present.join(cohorts, "cliente_id").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("n_active")
    )
    sizes = active.where(F.col("month") == F.col("cohort")).select("cohort", F.col("n_active").alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort",
        "month",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "n_active",
        "cohort_size",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention of accounts by the month they first appear."""
    return retention_cohorts_of(clean_accounts(Tables(spark, tables_dir).raw_accounts()))


def survival_uplift_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, month=None) -> DataFrame:
    """Write the survival and campaign tables of month M under ``out_dir``."""
    out_dir = out_dir or fresh_work_path(spark, "survival_uplift")
    tables = Tables(spark, tables_dir)
    base = f"{out_dir}/clean_month"
    _clean_month(spark, tables_dir, month).write.mode("overwrite").parquet(base)
    rows = spark.read.parquet(base)
    km_curve(rows).write.mode("overwrite").parquet(f"{out_dir}/km_global")
    scored = scored_rows(tables, month, ["tiempo_al_evento"])
    for g, src in (("segmento", rows), ("region", rows), ("cuadrante", scored)):
        km_by_group_of(src, g).write.mode("overwrite").parquet(f"{out_dir}/km_by_group/{g}")
    km_90d_by_segment_of(rows).write.mode("overwrite").parquet(f"{out_dir}/km_90d_by_segment")
    campaign_effect_of(campaign_outcomes(tables)).write.mode("overwrite").parquet(f"{out_dir}/campaign_effect")
    km_horizons_of(rows).write.mode("overwrite").parquet(f"{out_dir}/km_horizons")
    return spark.read.parquet(f"{out_dir}/km_horizons")


# ---- reference SQL (DuckDB) --------------------------------------------------


def _km_sql(source: str, group: str | None) -> str:
    """Kaplan-Meier curve of ``source`` rows (tiempo_al_evento, churn[, grupo])."""
    g = f"{group} AS grupo, " if group else ""
    gk = "grupo, " if group else ""
    part = "PARTITION BY grupo " if group else ""
    return f""", kc AS (SELECT {g}tiempo_al_evento AS t, count(*) AS n, sum(churn) AS d FROM {source} GROUP BY ALL),
kr AS (SELECT {gk}t, d, sum(n) OVER ({part}ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM kc),
ke AS (SELECT {gk}t, at_risk::BIGINT AS at_risk, d::BIGINT AS deaths, 1 - d / at_risk AS f FROM kr WHERE d > 0),
km AS (
  SELECT DISTINCT {gk}0.0 AS t, NULL::BIGINT AS at_risk, NULL::BIGINT AS deaths, 1.0 AS survival FROM kc
  UNION ALL
  SELECT {gk}t, at_risk, deaths,
         product(f) OVER ({part}ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival FROM ke
)"""


_CLEAN_MONTH = f"""WITH {CLEAN_ROWS_SQL},
cm AS (SELECT * FROM clean WHERE snapshot_month = {LATEST_MONTH_SQL})"""

KM_GLOBAL_SQL = _CLEAN_MONTH + _km_sql("cm", None) + "\nSELECT t, at_risk, deaths, survival FROM km"
KM_HORIZONS_SQL = (
    _CLEAN_MONTH
    + _km_sql("cm", None)
    + """
SELECT h AS horizonte, min(t) AS t_evento, arg_min(survival, t) AS supervivencia
FROM km, (VALUES (30), (60), (90), (180), (365)) hs(h) WHERE t >= h GROUP BY h"""
)
KM_90D_BY_SEGMENT_SQL = (
    _CLEAN_MONTH
    + ", cs AS (SELECT * FROM cm WHERE segmento IS NOT NULL)"
    + _km_sql("cs", "segmento")
    + """
SELECT s.grupo AS segmento,
  COALESCE((SELECT arg_min(survival, t) FROM km k WHERE k.grupo = s.grupo AND k.t >= 90),
           (SELECT arg_max(survival, t) FROM km k WHERE k.grupo = s.grupo)) AS supervivencia_90d,
  s.n
FROM (SELECT segmento AS grupo, count(*) AS n FROM cs GROUP BY segmento) s"""
)
KM_BY_GROUP_SQL = scored_sql(
    ", big AS (SELECT * FROM scored WHERE segmento IS NOT NULL AND segmento IN "
    "(SELECT segmento FROM scored WHERE segmento IS NOT NULL GROUP BY segmento HAVING count(*) >= 10))"
    + _km_sql("big", "segmento")
    + "\nSELECT grupo, t, at_risk, deaths, survival FROM km"
)
CAMPAIGN_EFFECT_SQL = f"""WITH {CLEAN_ROWS_SQL},
ca AS (SELECT DISTINCT * FROM campaign_assignments),
per AS (SELECT campaign, cliente_id, count(DISTINCT arm) AS arms, min(arm) AS arm,
               date_trunc('month', min(assigned_at))::DATE AS am FROM ca GROUP BY campaign, cliente_id),
lastc AS (SELECT cliente_id, max(snapshot_month) AS lc FROM clean WHERE churn = 1 GROUP BY cliente_id),
o AS (SELECT p.campaign, p.cliente_id, p.arm, c.segmento,
             CASE WHEN l.lc IS NOT NULL AND l.lc >= p.am THEN 1 ELSE 0 END AS y
      FROM per p JOIN clean c ON c.cliente_id = p.cliente_id AND c.snapshot_month = p.am
      LEFT JOIN lastc l ON l.cliente_id = p.cliente_id
      WHERE p.arms = 1),
g AS (
  SELECT campaign, segmento, arm, y FROM o WHERE segmento IS NOT NULL
  UNION ALL SELECT campaign, '(todos)' AS segmento, arm, y FROM o
)
SELECT campaign, segmento,
  count(*) FILTER (WHERE arm = 'tratamiento') AS n_tratamiento,
  count(*) FILTER (WHERE arm = 'control') AS n_control,
  avg(y) FILTER (WHERE arm = 'tratamiento') AS churn_tratamiento,
  avg(y) FILTER (WHERE arm = 'control') AS churn_control,
  avg(y) FILTER (WHERE arm = 'control') - avg(y) FILTER (WHERE arm = 'tratamiento') AS efecto
FROM g GROUP BY campaign, segmento"""

RETENTION_COHORTS_SQL = f"""WITH {CLEAN_ROWS_SQL},
p AS (SELECT DISTINCT cliente_id, snapshot_month AS month FROM clean),
c AS (SELECT cliente_id, min(month) AS cohort FROM p GROUP BY cliente_id),
a AS (SELECT cohort, month, count(*) AS n_active FROM p JOIN c USING (cliente_id) GROUP BY cohort, month)
SELECT a.cohort, a.month, datediff('month', a.cohort, a.month)::INTEGER AS months_since, a.n_active,
  s.n_active AS cohort_size, a.n_active / s.n_active AS retention
FROM a JOIN a s ON s.cohort = a.cohort AND s.month = s.cohort"""
