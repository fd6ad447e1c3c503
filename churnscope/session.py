"""Session settings and the shared work folder.

Jobs that persist models, cut lineage or write side tables put them under the
folder the cluster names in ``spark.checkpoint.dir``. The library only reads
that setting; whoever builds the session decides where it points.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "churnscope",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Build a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; its skew-join handling splits a hot account key. The session
    time zone is pinned to UTC because every timestamp of the exports is UTC
    wall time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:  # else the cluster's own value holds
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would break
    as soon as an executor on another host is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder for one run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def disk_state_session(spark: SparkSession) -> SparkSession:
    """A session for streams whose keyed state never expires: the state lies on
    disk, and the caller's own settings stay as they are."""
    session = spark.newSession()
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    # Each partition has a store of its own: they share one memory bound, write
    # changes only, and reserve no disk space.
    for key, value in {"boundedMemoryUsage": "true", "maxMemoryUsageMB": "200", "changelogCheckpointing.enabled": "true", "allowFAllocate": "false"}.items():
        session.conf.set(f"spark.sql.streaming.stateStore.rocksdb.{key}", value)
    return session
