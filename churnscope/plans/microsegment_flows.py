"""High-risk microsegments followed from month to month.

Every month is clustered anew, so its labels mean nothing to other months. Clusters
of neighbouring months are paired so that paired centres lie closest together, and a
cluster passes its identity on to its partner.
"""

from __future__ import annotations

from functools import partial
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.plans.drift_history import snapshot_months
from churnscope.plans.models import CLUSTER_COLUMNS, fit_together, microsegment_labels
from churnscope.plans.scoring import scored_features
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.catalog import Tables

#: Identity of accounts that are in no cluster of a month.
OUTSIDE = -1


def best_pairs(a: np.ndarray, b: np.ndarray) -> dict[int, int]:
    """Rows of ``b`` paired with rows of ``a``, one to one and as many as possible,
    with the least sum of squared distances. Months have a handful of clusters, so
    all pairings are tried."""
    far = ((a[:, None] - b[None, :]) ** 2).sum(axis=2)
    short, long = sorted(far.shape)
    if far.shape[0] > far.shape[1]:
        best = min(permutations(range(long), short), key=lambda p: sum(far[i, j] for j, i in enumerate(p)))
        return {j: i for j, i in enumerate(best)}
    best = min(permutations(range(long), short), key=lambda p: sum(far[i, j] for i, j in enumerate(p)))
    return {j: i for i, j in enumerate(best)}


def _centres(labelled: DataFrame) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Labels of a month's clusters, their sizes, and mean and variance of the
    clustered variables in each."""
    rows = labelled.groupBy("label").agg(
        F.count(F.lit(1)), *[F.avg(c) for c in CLUSTER_COLUMNS], *[F.var_pop(c) for c in CLUSTER_COLUMNS]
    ).orderBy("label").collect()
    table = np.array([r[1:] for r in rows], float)
    k = len(CLUSTER_COLUMNS)
    return [r[0] for r in rows], table[:, 0], table[:, 1 : 1 + k], table[:, 1 + k :]


def _standardised(one, other) -> tuple[np.ndarray, np.ndarray]:
    """Centres of two months by mean and spread of all their clustered rows."""
    n, means, variances = (np.concatenate((a, b)) for a, b in zip(one[1:], other[1:]))
    mean = n @ means / n.sum()
    spread = np.sqrt(n @ (variances + (means - mean) ** 2) / n.sum())
    scale = np.where(spread > 0, spread, np.inf)
    return (one[2] - mean) / scale, (other[2] - mean) / scale


def followed_clusters(months: list[DataFrame]) -> list[dict[int, int]]:
    """Identity of every label of each month, from rows of label and the clustered
    variables. The first month's labels are its identities; a cluster without a
    partner in the month before gets the smallest number never used."""
    identities: list[dict[int, int]] = []
    used = 0
    before = None
    for labelled in months:
        now = _centres(labelled)
        named = {}
        if before is None:
            named = {label: label for label in now[0]}
        else:
            pairs = best_pairs(*_standardised(before, now))
            named = {now[0][j]: identities[-1][before[0][i]] for j, i in pairs.items()}
        for label in now[0]:
            if label not in named:
                named[label] = used
                used += 1
            used = max(used, named[label] + 1)
        identities.append(named)
        before = now
    return identities


def microsegment_flows(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """How many high-risk accounts move between microsegments from one clustered
    month to the next, -1 standing for no microsegment.

    Each account's identity per month is written to ``out_path``. Months with too
    few high-risk accounts for clusters are passed over.
    """
    checkpoint_root(spark)
    tables = Tables(spark, tables_dir)

    def labelled(month) -> DataFrame | None:
        scored = scored_features(tables, month).checkpoint()
        labels, wcss = microsegment_labels(scored)
        if wcss is None:
            return None
        values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CLUSTER_COLUMNS]
        return scored.select("cliente_id", *values).join(labels.withColumnRenamed("microsegmento", "label"), "cliente_id").checkpoint()

    every = snapshot_months(tables)
    found_months = {m: rows for m, rows in zip(every, fit_together(spark, [partial(labelled, m) for m in every])) if rows is not None}
    months, clustered = list(found_months), list(found_months.values())
    found = spark.createDataFrame([], "periodo date, cliente_id string, identidad int")
    for month, rows, named in zip(months, clustered, followed_clusters(clustered)):
        identity = F.create_map(*[F.lit(v).cast("int") for pair in named.items() for v in pair])
        found = found.union(rows.select(F.lit(month), "cliente_id", identity[F.col("label").cast("int")]))
    out_path = out_path or fresh_work_path(spark, "microsegment_identities")
    found.write.mode("overwrite").parquet(out_path)
    return flows(spark.read.schema(found.schema).parquet(out_path), months)


def flows(identities: DataFrame, months: list) -> DataFrame:
    """Accounts by identity in each month of ``months`` and in the one before."""
    steps = identities.sparkSession.createDataFrame(list(zip(months, months[1:])), "antes date, periodo date")
    # An account has a row for each month in which it is clustered.
    here = identities.join(F.broadcast(steps), "periodo").select("periodo", "cliente_id", F.col("identidad").alias("destino"))
    there = identities.withColumnRenamed("periodo", "antes").join(F.broadcast(steps), "antes")
    there = there.select("periodo", "cliente_id", F.col("identidad").alias("origen"))
    return (
        there.join(here, ["periodo", "cliente_id"], "full")
        .groupBy("periodo", F.coalesce("origen", F.lit(OUTSIDE)).alias("origen"), F.coalesce("destino", F.lit(OUTSIDE)).alias("destino"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
