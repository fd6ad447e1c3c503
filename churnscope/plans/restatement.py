"""What corrected exports change in months that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.plans.features import feature_table, write_feature_table
from churnscope.schema import FEATURES
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.accounts import clean_accounts
from churnscope.sources.catalog import Tables
from churnscope.sources.sinks import read_back

#: Difference from which a feature counts as changed.
CHANGED = 1e-6
KEY = ["snapshot_month", "cliente_id"]


def _features_of(clean: DataFrame) -> DataFrame:
    return feature_table(clean, keys=["snapshot_month"], materialize=True)


def feature_changes(first: DataFrame, current: DataFrame) -> DataFrame:
    """Per month and feature: accounts, how many have another value, and the mean in
    both versions of the feature tables. Nulls count as 0."""

    def values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEY, F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in FEATURES]).alias(name))

    both = values(first, "a").join(values(current, "b"), KEY)
    each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col("a")[i].alias("x"), F.col("b")[i].alias("y")) for i, f in enumerate(FEATURES)])
    return both.select(F.col("snapshot_month").alias("periodo"), F.inline(each)).groupBy("periodo", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.abs(F.col("x") - F.col("y")) > CHANGED).alias("n_cambiados"),
        F.avg("x").alias("media_primera"),
        F.avg("y").alias("media_vigente"),
    )


def restatement_run(spark: SparkSession, tables_dir: str, features_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """Which model features moved, and how far, when later exports corrected a month.

    Compares every month as it was first exported with its latest export. The feature
    tables of corrected months are rewritten under ``features_path``; those of other
    months stay as they are. The report is written to ``out_path``.
    """
    checkpoint_root(spark)
    raw = Tables(spark, tables_dir).raw_accounts()
    exports = raw.groupBy(*KEY).agg((F.min("exported_at") < F.max("exported_at")).alias("again"))
    corrected = [r[0] for r in exports.where("again").select("snapshot_month").distinct().collect()]
    current = _features_of(clean_accounts(raw))
    write_feature_table(current.where(F.col("snapshot_month").isin(corrected)), features_path or fresh_work_path(spark, "features"))
    report = feature_changes(_features_of(clean_accounts(raw, first=True)), current)
    out_path = out_path or fresh_work_path(spark, "restatement")
    report.write.mode("overwrite").parquet(out_path)
    return read_back(report, out_path)
