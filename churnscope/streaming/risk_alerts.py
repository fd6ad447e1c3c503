"""Streaming alerts when an account's score rises to the risk threshold.

The scoring log is read as a file stream. Every series (an account and workspace)
is ordered by scoring time, and a score at or above the threshold is an alert if it
is the first of its series or follows one below. Late rows take their place in the
series, so they may add, change or withdraw alerts already written.

Each micro-batch stores its new scores in a folder of its own and recomputes the
series they touch; the alerts of all other series are taken over from the version
before. Both folders are named by the batch number, so a batch that is repeated
after a stop replaces what it wrote and nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.schema import RISK_THRESHOLD, SCORE_LOG_SCHEMA
from churnscope.session import disk_state_session, fresh_work_path
from churnscope.sources.scores import models_by_role
from churnscope.sources.catalog import Tables
from churnscope.streaming.score_monitor import stream_folder

ALERT_SCHEMA = "score_id bigint, cliente_id string, workspace string, scored_at timestamp_ntz, score double, score_previo double"


def threshold_crossings(scores: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """The scores that reach ``threshold`` from below or start their series."""
    series = Window.partitionBy("cliente_id", "workspace").orderBy("scored_at", "score_id")
    before = F.col("score_previo")
    return (
        scores.withColumn("score_previo", F.lag("score").over(series))
        .where((F.col("score") >= threshold) & (before.isNull() | (before < threshold)))
        .select("score_id", "cliente_id", "workspace", "scored_at", "score", "score_previo")
    )


def _series():
    """Null workspaces are one value: structs compare null fields as equal."""
    return F.struct("cliente_id", "workspace")


def _last_batch(spark: SparkSession, folder: str) -> int | None:
    """The greatest batch number with a complete alert table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(f.getPath().getParent().getName()) for f in found), default=None)


def run_risk_alerts(spark: SparkSession, tables: Tables, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has arrived since the last run in ``work_dir`` and return the
    corrected alert table."""
    champions = [i for i, (role, _) in models_by_role(tables.registry(), ["champion"]).items()]
    folder, name_filter = stream_folder(spark, tables.path("score_log"))
    reader = disk_state_session(spark).readStream.schema(SCORE_LOG_SCHEMA)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    usable = F.col("model_id").isin(champions) & F.col("score").isNotNull() & ~F.isnan("score")
    arrived = reader.parquet(folder).where(usable).select("score_id", "cliente_id", "workspace", "scored_at", "score").dropDuplicates(["score_id"])
    scores_dir, alerts_dir = f"{work_dir}/scores", f"{work_dir}/alerts"

    def correct(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{scores_dir}/batch={number}")
        touched = spark.read.parquet(f"{scores_dir}/batch={number}").select(_series().alias("series")).distinct()
        stored = spark.read.parquet(scores_dir).where(F.col("batch") <= number).withColumn("series", _series())
        alerts = threshold_crossings(stored.join(touched, "series", "left_semi"))
        if number > 0:
            before = spark.read.parquet(f"{alerts_dir}/{number - 1}").withColumn("series", _series())
            alerts = alerts.unionByName(before.join(touched, "series", "left_anti").drop("series"))
        alerts.write.mode("overwrite").parquet(f"{alerts_dir}/{number}")

    arrived.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(correct).trigger(availableNow=True).start().awaitTermination()
    last = _last_batch(spark, alerts_dir)
    return spark.createDataFrame([], ALERT_SCHEMA) if last is None else spark.read.parquet(f"{alerts_dir}/{last}")


def stream_risk_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts over the scoring log of a data folder; a second run with the same
    ``work_dir`` resumes after the rows already read."""
    return run_risk_alerts(spark, Tables(spark, tables_dir), work_dir or fresh_work_path(spark, "risk_alerts"))
