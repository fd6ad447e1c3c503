"""When accounts leave: expected time to churn, and what speeds churn up, from
histories in which most accounts are still active."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.weibull import TimeToEvent, fit_time_to_event
from churnscope.plans.feature_stats import CORRELATION_VARIABLES
from churnscope.plans.features import with_row_features
from churnscope.plans.models import month_feature_rows
from churnscope.plans.survival import cox_hazards_of
from churnscope.schema import FEATURES
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.accounts import clean_accounts, resolve_month
from churnscope.sources.catalog import Tables

#: A monthly row tells an account's signals for the days before its time.
DAYS_PER_ROW = 30


def _values(names: list[str]) -> list[F.Column]:
    return [F.col(f).cast("double") for f in names]


def fitted_times(features: DataFrame) -> DataFrame:
    """Model of the time to churn as a table: variable, mean, std and coef of every
    feature with spread, and rows ``(a)`` and ``(k)``. Empty if the rows have no
    finite maximum, see ``fit_time_to_event``."""
    stats = features.agg(*[F.avg(v) for v in _values(FEATURES)], *[F.stddev_pop(v) for v in _values(FEATURES)]).first()
    used = [(f, m, s) for f, m, s in zip(FEATURES, stats, stats[len(FEATURES) :]) if s]
    rows = features.select(
        F.greatest(F.col("tiempo_al_evento").cast("double"), F.lit(0.0)).alias("t"),
        F.when(F.col("churn") == 1, 1).otherwise(0).alias("event"),
        F.array(*[(F.col(f).cast("double") - m) / s for f, m, s in used]).cast("array<double>").alias("x"),
    )
    model = fit_time_to_event(rows, len(used))
    table = []
    if model is not None:
        table = [(f, float(m), float(s), float(b)) for (f, m, s), b in zip(used, model.b)]
        table += [("(a)", 0.0, 1.0, model.a), ("(k)", 0.0, 1.0, model.k)]
    return features.sparkSession.createDataFrame(table, "variable string, mean double, std double, coef double")


def predicted_times(features: DataFrame, model: DataFrame) -> DataFrame:
    """(cliente_id, pred, risk): logarithm of 1 + the median time to churn, and the
    risk, which falls with it from 1 to 0 over the rows. Null without a model."""
    rows = {r["variable"]: r for r in model.collect()}
    if not rows:
        return features.select("cliente_id", F.lit(None).cast("double").alias("pred"), F.lit(None).cast("double").alias("risk"))
    fitted = TimeToEvent(rows.pop("(a)")["coef"], np.array([r["coef"] for r in rows.values()]), rows.pop("(k)")["coef"])
    speed = sum((F.lit(r["coef"]) * (F.col(f).cast("double") - r["mean"]) / r["std"] for f, r in rows.items()), F.lit(fitted.a))
    pred = features.select("cliente_id", ((F.lit(math.log(math.log(2))) - speed) / fitted.k).alias("pred")).checkpoint()
    low, high = pred.agg(F.min("pred"), F.max("pred")).first()
    return pred.withColumn("risk", 1.0 - (F.col("pred") - F.lit(low)) / F.lit((high or 0.0) - (low or 0.0) + 1e-9))


def censored_risk(spark: SparkSession, tables_dir: str, reference_month=None, month=None, model_path: str | None = None) -> DataFrame:
    """Accounts of month M (default the latest) by expected time to churn.

    The model is fitted on the reference month (default the earliest), where an
    account that is still active counts as one that lasted at least so long, and is
    written to ``model_path``.
    """
    checkpoint_root(spark)
    tables = Tables(spark, tables_dir)
    raw = tables.raw_accounts()
    model_path = model_path or fresh_work_path(spark, "time_to_churn")
    fitted_times(month_feature_rows(tables, resolve_month(raw, reference_month, default="earliest")).checkpoint()).write.parquet(model_path)
    return predicted_times(month_feature_rows(tables, resolve_month(raw, month)), spark.read.parquet(model_path))


def hazards_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each change and activity signal speeds up churn, from all months.

    Every monthly row stands for the 30 days up to its time, with that month's
    signals; an account that churns is compared with the rows that cover this time.
    """
    checkpoint_root(spark)
    rows = with_row_features(clean_accounts(Tables(spark, tables_dir).raw_accounts()))
    return cox_hazards_of(rows, CORRELATION_VARIABLES, days_covered=DAYS_PER_ROW)
