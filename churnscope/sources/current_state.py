"""The current-state account table: each account's latest clean row.

Monthly exports are merged as upserts keyed by cliente_id. Each merge writes a
new version folder (``<state>/version=N``), which counts once it is complete, so a
job that stops mid-write resumes from the version before. A row replaces its
account's if it is of a later month, or exported later for the same month; applying
the same rows again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.schema import CLEAN_COLUMNS

STATE_COLUMNS = [
    "cliente_id",
    "last_month",
    "is_active",
    "segmento",
    "region",
    "tenure_meses",
    "plan_precio",
    "num_usuarios",
    "churn",
    "tiempo_al_evento",
    "exported_at",
]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def latest_version(spark: SparkSession, state_dir: str) -> int | None:
    """Number of the newest version that was written completely."""
    fs, root, jvm = _fs(spark, state_dir)
    if not fs.exists(root):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    numbers = [int(n.split("=", 1)[1]) for n in names if n.startswith("version=")]
    done = [n for n in numbers if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{_version_path(state_dir, n)}/accounts/_SUCCESS"))]
    return max(done, default=None)


def _version_path(state_dir: str, version: int) -> str:
    return f"{state_dir.rstrip('/')}/version={version}"


def upsert(state: DataFrame | None, month_rows: DataFrame) -> DataFrame:
    """Merge clean rows into the state: latest (snapshot_month, exported_at) wins.

    A grouped ``max(struct(...))`` keeps one row per account with a map-side
    partial step; no account-level sort is needed.
    """
    rest = [c for c in CLEAN_COLUMNS if c not in ("cliente_id", "snapshot_month", "exported_at")]
    rows = month_rows.select(*CLEAN_COLUMNS)
    both = rows if state is None else state.select(*CLEAN_COLUMNS).unionByName(rows)
    best = both.groupBy("cliente_id").agg(F.max(F.struct("snapshot_month", "exported_at", *rest)).alias("r"))
    return best.select("cliente_id", "r.snapshot_month", *[f"r.{c}" for c in rest], "r.exported_at").select(*CLEAN_COLUMNS)


def merge_months(spark: SparkSession, clean: DataFrame, state_dir: str, months: list[dt.date] | None = None) -> str:
    """Merge the rows of the given months (default: every month of ``clean``) in
    one pass and return the path of the newest version.

    A row counts if its account is new or has an older row, so parts of a month may
    come in any order and at any time. If no row does, the table stays as it is.
    """
    version = latest_version(spark, state_dir)
    rows = clean if months is None else clean.where(F.col("snapshot_month").isin(months))
    if version is None:
        state, pending = None, rows
    else:
        state = spark.read.parquet(f"{_version_path(state_dir, version)}/accounts")
        held = state.select("cliente_id", F.struct("snapshot_month", "exported_at").alias("held"))
        newer = F.col("held").isNull() | (F.struct("snapshot_month", "exported_at") > F.col("held"))
        pending = rows.join(held, "cliente_id", "left").where(newer).drop("held")
        if pending.isEmpty():
            return _version_path(state_dir, version)
    path = _version_path(state_dir, 0 if version is None else version + 1)
    upsert(state, pending).write.mode("overwrite").parquet(f"{path}/accounts")
    return path


def current_state(spark: SparkSession, version_path: str) -> DataFrame:
    """The current-state table with last_month and is_active."""
    state = spark.read.parquet(f"{version_path}/accounts")
    latest = state.agg(F.max("snapshot_month").alias("_m")).first()["_m"]
    return state.select(
        "cliente_id",
        F.col("snapshot_month").alias("last_month"),
        (F.col("snapshot_month") == F.lit(latest)).alias("is_active"),
        *STATE_COLUMNS[3:],
    )
