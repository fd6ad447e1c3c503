"""Production scoring log, model registry and campaign assignments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.schema import CAMPAIGN_SCHEMA, REGISTRY_SCHEMA, SCORE_LOG_SCHEMA
from churnscope.sources.accounts import require_path


def read_score_log(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path)
    return spark.read.schema(SCORE_LOG_SCHEMA).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def read_campaigns(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path)
    return spark.read.schema(CAMPAIGN_SCHEMA).parquet(path)


def models_by_role(registry: DataFrame, roles: list[str]) -> dict[int, tuple[str, str]]:
    """model_id -> (role, model_name) for registry rows with one of ``roles``.

    The registry holds one row per deployed model and does not grow with the
    data, so it is read to the driver and turned into literals; the score-log
    scan then filters on ``model_id`` in Parquet.
    """
    rows = registry.where(F.col("role").isin(roles)).select("model_id", "role", "model_name").collect()
    return {int(r["model_id"]): (r["role"], r["model_name"]) for r in rows}


def month_range(month: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[first instant, first instant of next month) of a calendar month."""
    start = dt.datetime(month.year, month.month, 1)
    nxt = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return start, nxt


def latest_scores(score_log: DataFrame, model_ids: list[int], month: dt.date) -> DataFrame:
    """Latest non-null score per (cliente_id, model_id) within a month.

    Latest = greatest scored_at, then greatest score_id; re-delivered copies
    share both and so count once. ``max(struct(...))`` is an ordinary
    aggregate with a map-side partial step, so the reseller account that
    holds a tenth of the log is reduced to one row per map task before the
    shuffle rather than landing whole in one reducer. The month and model
    filters are literals and reach the Parquet scan.
    """
    start, end = month_range(month)
    picked = (
        score_log.where(
            F.col("model_id").isin(model_ids)
            & F.col("score").isNotNull()
            & (F.col("scored_at") >= F.lit(start).cast("timestamp_ntz"))
            & (F.col("scored_at") < F.lit(end).cast("timestamp_ntz"))
        )
        .groupBy("cliente_id", "model_id")
        .agg(F.max(F.struct("scored_at", "score_id", "score")).alias("p"))
    )
    return picked.select("cliente_id", "model_id", F.col("p.score").alias("score"))


def latest_scores_by_month(score_log: DataFrame, model_ids: list[int], months: list[dt.date] | None = None) -> DataFrame:
    """Latest non-null score per (cliente_id, model_id, calendar month).

    Same rule as :func:`latest_scores`, for every month at once (or the
    listed ones): one grouped pass with map-side reduction of the hot key.
    """
    rows = score_log.where(F.col("model_id").isin(model_ids) & F.col("score").isNotNull())
    if months:
        cond = None
        for m in months:
            start, end = month_range(m)
            c = (F.col("scored_at") >= F.lit(start).cast("timestamp_ntz")) & (
                F.col("scored_at") < F.lit(end).cast("timestamp_ntz")
            )
            cond = c if cond is None else cond | c
        rows = rows.where(cond)
    picked = rows.groupBy(
        "cliente_id", "model_id", F.trunc(F.col("scored_at").cast("date"), "month").alias("month")
    ).agg(F.max(F.struct("scored_at", "score_id", "score")).alias("p"))
    return picked.select("cliente_id", "model_id", "month", F.col("p.score").alias("score"))
