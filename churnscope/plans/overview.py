"""Overview tables of the scored accounts: the global filter, the KPI row,
quadrant counts, churn by segment, value counts, the top-20 priority list
and score bands.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.schema import QUADRANTS, Q_TOP
from churnscope.plans.scoring import SCORED_COLUMNS, scored_rows, scored_sql
from churnscope.session import fresh_work_path
from churnscope.sources.catalog import Tables


@dataclass(frozen=True)
class AccountFilter:
    """Selection of scored accounts.

    Empty ``segments`` or ``regions`` means no restriction; an empty
    ``quadrants`` list selects nothing. Matching is exact and
    case-sensitive; a null segment or region never matches a list.
    """

    segments: list[str] = field(default_factory=list)
    regions: list[str] = field(default_factory=list)
    score_lo: float = 0.0
    score_hi: float = 1.0
    quadrants: list[str] = field(default_factory=lambda: list(QUADRANTS))
    ltv_min: float = 0.0

    def predicate(self) -> Column:
        p = F.col("churn_score").between(F.lit(self.score_lo), F.lit(self.score_hi))
        p = p & (F.col("ltv_estimado") >= F.lit(self.ltv_min))
        if self.segments:
            p = p & F.coalesce(F.col("segmento").isin(self.segments), F.lit(False))
        if self.regions:
            p = p & F.coalesce(F.col("region").isin(self.regions), F.lit(False))
        if self.quadrants:
            p = p & F.col("cuadrante").isin(self.quadrants)
        else:
            p = F.lit(False)
        return F.coalesce(p, F.lit(False))


DEFAULT_FILTER = AccountFilter()


def filtered(scored: DataFrame, flt: AccountFilter | None = None) -> DataFrame:
    """Rows passing ``flt``; ``None`` applies no filter at all."""
    return scored if flt is None else scored.where(flt.predicate())


def kpis(scored: DataFrame) -> DataFrame:
    """One KPI row; sums over no rows are 0 and the churn rate is 0."""
    n = F.count(F.lit(1))
    churners = F.coalesce(F.sum("churn"), F.lit(0)).cast("bigint")
    mrr_total = F.coalesce(F.sum("mrr"), F.lit(0.0))
    mrr_real = F.coalesce(F.sum(F.when(F.col("churn") == 1, F.col("mrr"))), F.lit(0.0))
    mrr_score = F.coalesce(F.sum(F.col("mrr") * F.col("churn_score")), F.lit(0.0))
    agg = scored.agg(
        n.alias("total_clientes"),
        churners.alias("churners"),
        mrr_total.alias("mrr_total"),
        mrr_real.alias("mrr_en_riesgo_real"),
        mrr_score.alias("mrr_en_riesgo_score"),
    )
    return agg.select(
        "total_clientes",
        "churners",
        F.when(F.col("total_clientes") > 0, F.col("churners") / F.col("total_clientes"))
        .otherwise(F.lit(0.0))
        .alias("tasa_churn"),
        "mrr_total",
        "mrr_en_riesgo_real",
        F.try_divide(100.0 * F.col("mrr_en_riesgo_real"), F.col("mrr_total")).alias("pct_mrr_riesgo"),
        "mrr_en_riesgo_score",
    )


def quadrant_counts_of(scored: DataFrame) -> DataFrame:
    return scored.groupBy("cuadrante").agg(F.count(F.lit(1)).alias("n"))


def churn_by_segment_of(scored: DataFrame) -> DataFrame:
    return (
        scored.where(F.col("segmento").isNotNull())
        .groupBy("segmento")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("churn").alias("tasa_churn"))
        .select("segmento", "n", "tasa_churn", (100.0 * F.col("tasa_churn")).alias("tasa_pct"))
    )


def top20_of(scored: DataFrame) -> DataFrame:
    """The 20 highest scores of the top-priority quadrant, ties by key.

    ``orderBy(...).limit(20)`` plans as a take-ordered: each task keeps its
    own top 20 and only those reach the final merge.
    """
    top = (
        scored.where(F.col("cuadrante") == F.lit(Q_TOP))
        .orderBy(F.col("churn_score").desc(), F.col("cliente_id").asc())
        .limit(20)
    )
    w = Window.orderBy(F.col("churn_score").desc(), F.col("cliente_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "cliente_id",
        "segmento",
        "region",
        "churn_score",
        "ltv_estimado",
        "mrr",
        "dias_renovacion",
        "delta_nps",
        "friccion_score",
    )


def value_counts_of(scored: DataFrame, flt: AccountFilter = DEFAULT_FILTER) -> DataFrame:
    """Rows per segment and per region value (null included), with how many
    of them the filter selects. One grouped pass over both dimensions."""
    sel = flt.predicate().cast("int")
    dims = F.array(
        F.struct(F.lit("segmento").alias("dimension"), F.col("segmento").alias("value")),
        F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
    )
    return (
        scored.select(F.inline(dims), sel.alias("_sel"))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("n_total"), F.sum("_sel").cast("bigint").alias("n_selected"))
    )


def score_bands_of(scored: DataFrame, first_n: int = 50) -> DataFrame:
    """Accounts of each score band with the band size, first ``first_n`` by key."""
    s = F.col("churn_score")
    bands = F.array(
        F.when(s > 0.65, F.lit("alto")),
        F.when((s > 0.35) & (s <= 0.65), F.lit("medio")),
        F.when(s < 0.20, F.lit("bajo")),
        F.when(s > 0.55, F.lit("pool_cf")),
    )
    exploded = scored.select("cliente_id", "churn_score", F.explode(bands).alias("banda")).where(
        F.col("banda").isNotNull()
    )
    sizes = exploded.groupBy("banda").agg(F.count(F.lit(1)).alias("band_size"))
    # A band can hold most accounts, so the first rows of each band come from
    # a distributed take-ordered per band rather than a window over the band.
    firsts = None
    for band in ("alto", "medio", "bajo", "pool_cf"):
        part = exploded.where(F.col("banda") == band).orderBy("cliente_id").limit(first_n)
        firsts = part if firsts is None else firsts.unionByName(part)
    return firsts.join(F.broadcast(sizes), "banda").select("banda", "cliente_id", "churn_score", "band_size")


# ---- registered queries: (spark, tables folder) -> DataFrame -------------


# Columns that the priority list shows beside the scored ones.
PRIORITY_DETAILS = ["dias_renovacion", "delta_nps", "friccion_score"]


def _scored(spark: SparkSession, tables_dir: str, month, extra: Sequence[str] = ()) -> DataFrame:
    return scored_rows(Tables(spark, tables_dir), month, extra)


def global_filter(spark: SparkSession, tables_dir: str, month: dt.date | str | None = None,
                  flt: AccountFilter = DEFAULT_FILTER) -> DataFrame:
    return filtered(_scored(spark, tables_dir, month), flt).select(*SCORED_COLUMNS)


def kpi_summary(spark: SparkSession, tables_dir: str, month=None, flt: AccountFilter | None = None) -> DataFrame:
    return kpis(filtered(_scored(spark, tables_dir, month), flt))


def quadrant_counts(spark: SparkSession, tables_dir: str, month=None, flt: AccountFilter | None = None) -> DataFrame:
    return quadrant_counts_of(filtered(_scored(spark, tables_dir, month), flt))


def churn_by_segment(spark: SparkSession, tables_dir: str, month=None, flt: AccountFilter | None = None) -> DataFrame:
    return churn_by_segment_of(filtered(_scored(spark, tables_dir, month), flt))


def top20_priority(spark: SparkSession, tables_dir: str, month=None, flt: AccountFilter | None = None) -> DataFrame:
    return top20_of(filtered(_scored(spark, tables_dir, month, PRIORITY_DETAILS), flt))


def value_counts(spark: SparkSession, tables_dir: str, month=None, flt: AccountFilter = DEFAULT_FILTER) -> DataFrame:
    return value_counts_of(_scored(spark, tables_dir, month), flt)


def score_bands(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    return score_bands_of(_scored(spark, tables_dir, month))


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, month=None,
                      flt: AccountFilter | None = None) -> DataFrame:
    """Recompute the overview for a selection and write its tables.

    The filtered scored rows are written once and every overview table is
    computed from that written copy, so the scoring lineage runs once.
    Writes quadrant_counts, churn_by_segment, top20_priority and kpis under
    ``out_dir`` and returns the KPI row read back.
    """
    out_dir = out_dir or fresh_work_path(spark, "dashboard")
    sel_path = f"{out_dir}/selection"
    filtered(_scored(spark, tables_dir, month, PRIORITY_DETAILS), flt).write.mode("overwrite").parquet(sel_path)
    sel = spark.read.parquet(sel_path)
    quadrant_counts_of(sel).write.mode("overwrite").parquet(f"{out_dir}/quadrant_counts")
    churn_by_segment_of(sel).write.mode("overwrite").parquet(f"{out_dir}/churn_by_segment")
    top20_of(sel).write.mode("overwrite").parquet(f"{out_dir}/top20_priority")
    kpis(sel).write.mode("overwrite").parquet(f"{out_dir}/kpis")
    return spark.read.parquet(f"{out_dir}/kpis")


# ---- reference SQL (DuckDB); global_filter and value_counts use the filter's defaults

_DEFAULT_FILTER = (
    "churn_score BETWEEN 0.0 AND 1.0 AND ltv_estimado >= 0.0 AND cuadrante IN "
    "('Máxima Prioridad', 'Intervención Ligera', 'Proteger Relación', 'Monitoreo Pasivo')"
)
GLOBAL_FILTER_SQL = scored_sql(
    f"SELECT cliente_id, segmento, region, churn, ltv_estimado, mrr, churn_score, cuadrante, decil_riesgo, "
    f"mrr_en_riesgo FROM scored WHERE {_DEFAULT_FILTER}"
)
KPI_SUMMARY_SQL = scored_sql(
    f"""SELECT count(*) AS total_clientes, COALESCE(sum(churn), 0)::BIGINT AS churners,
  CASE WHEN count(*) > 0 THEN COALESCE(sum(churn), 0) / count(*) ELSE 0.0 END AS tasa_churn,
  COALESCE(sum(mrr), 0.0) AS mrr_total,
  COALESCE(sum(mrr) FILTER (WHERE churn = 1), 0.0) AS mrr_en_riesgo_real,
  CASE WHEN COALESCE(sum(mrr), 0.0) = 0 THEN NULL
       ELSE 100.0 * COALESCE(sum(mrr) FILTER (WHERE churn = 1), 0.0) / sum(mrr) END AS pct_mrr_riesgo,
  COALESCE(sum(mrr * churn_score), 0.0) AS mrr_en_riesgo_score
FROM scored"""
)
QUADRANT_COUNTS_SQL = scored_sql("SELECT cuadrante, count(*) AS n FROM scored GROUP BY cuadrante")
CHURN_BY_SEGMENT_SQL = scored_sql(
    f"""SELECT segmento, count(*) AS n, avg(churn) AS tasa_churn, 100.0 * avg(churn) AS tasa_pct
FROM scored WHERE segmento IS NOT NULL GROUP BY segmento"""
)
VALUE_COUNTS_SQL = scored_sql(
    f"""SELECT 'segmento' AS dimension, segmento AS value, count(*) AS n_total,
  count(*) FILTER (WHERE {_DEFAULT_FILTER}) AS n_selected FROM scored GROUP BY segmento
UNION ALL
SELECT 'region' AS dimension, region AS value, count(*) AS n_total,
  count(*) FILTER (WHERE {_DEFAULT_FILTER}) AS n_selected FROM scored GROUP BY region"""
)
TOP20_PRIORITY_SQL = scored_sql(
    f"""SELECT row_number() OVER (ORDER BY churn_score DESC, cliente_id ASC)::INTEGER AS rank, cliente_id, segmento,
  region, churn_score, ltv_estimado, mrr, dias_renovacion, delta_nps, friccion_score
FROM scored WHERE cuadrante = 'Máxima Prioridad'
ORDER BY churn_score DESC, cliente_id ASC LIMIT 20"""
)
SCORE_BANDS_SQL = scored_sql(
    """, bands AS (
  SELECT 'alto' AS banda, cliente_id, churn_score FROM scored WHERE churn_score > 0.65
  UNION ALL SELECT 'medio', cliente_id, churn_score FROM scored WHERE churn_score > 0.35 AND churn_score <= 0.65
  UNION ALL SELECT 'bajo', cliente_id, churn_score FROM scored WHERE churn_score < 0.20
  UNION ALL SELECT 'pool_cf', cliente_id, churn_score FROM scored WHERE churn_score > 0.55
)
SELECT banda, cliente_id, churn_score, band_size FROM (
  SELECT *, row_number() OVER (PARTITION BY banda ORDER BY cliente_id) AS _rn,
         count(*) OVER (PARTITION BY banda) AS band_size FROM bands
) WHERE _rn <= 50"""
)
