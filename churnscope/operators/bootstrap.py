"""Paired bootstrap of the ROC AUC difference between two models.

A model's AUC is the mean, over the accounts of one class, of the share of the
other class that the account is ranked correctly against. These shares are
computed once per account from running totals over distinct scores. A resample
then only reweights accounts: to first order, its AUC difference is the weighted
mean of their share differences. So every replicate is one group of a plain
aggregate that combines before the shuffle, at any number of accounts.

Resampling with replacement is approximated by independent Poisson(1) weights
drawn from a hash of (account, replicate, seed): replicates are reproducible and
do not depend on row order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.running import running_totals
from churnscope.session import checkpoint_root

# Cumulative Poisson(1) probabilities P(K <= k), k = 0..11.
POISSON1_CDF = [sum(math.exp(-1.0) / math.factorial(j) for j in range(k + 1)) for k in range(12)]


def poisson_weight(key_col: str, replicate_col: str, seed: int) -> F.Column:
    """Poisson(1) draw from a uniform made of a 64-bit hash."""
    h = F.xxhash64(F.col(key_col), F.col(replicate_col), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)
    w = F.lit(0)
    for p in POISSON1_CDF:
        w = w + F.when(u > F.lit(p), 1).otherwise(0)
    return w


def _ranked_shares(pairs: DataFrame, score: str) -> DataFrame:
    """Per distinct score: the share of negatives that a positive with this score
    beats, and the share of positives that beat a negative with it; ties count
    one half. Null where the other class is empty."""
    counts = pairs.groupBy(score).agg(
        F.sum("y").cast("bigint").alias("pos"), F.sum(1 - F.col("y")).cast("bigint").alias("neg")
    )
    cum = running_totals(counts, [], [score], ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.crossJoin(F.broadcast(totals)).select(
        score,
        F.try_divide(F.col("cum_neg") - F.col("neg") / 2.0, F.col("N")).alias(f"{score}_pos"),
        F.try_divide(F.col("P") - F.col("cum_pos") + F.col("pos") / 2.0, F.col("P")).alias(f"{score}_neg"),
    )


def ranking_gaps(pairs: DataFrame) -> DataFrame:
    """(cliente_id, y, gap) from (cliente_id, y, s_champ, s_chall).

    ``gap`` is the share of the other class that the champion ranks correctly
    against the account, minus the challenger's. Its mean over either class is
    the exact AUC difference. Materialised once for the passes that follow, as are
    the pairs, which are read three times.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint()
    shares = pairs.join(_ranked_shares(pairs, "s_champ"), "s_champ").join(_ranked_shares(pairs, "s_chall"), "s_chall")
    gap = F.when(F.col("y") == 1, F.col("s_champ_pos") - F.col("s_chall_pos")).otherwise(
        F.col("s_champ_neg") - F.col("s_chall_neg")
    )
    return shares.select("cliente_id", "y", gap.alias("gap")).checkpoint(eager=True)


def auc_difference(gaps: DataFrame) -> DataFrame:
    """One row: accounts and exact AUC difference (null if a class is empty)."""
    return gaps.agg(F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("y") == 1, F.col("gap"))).alias("auc_diff"))


def paired_auc_bootstrap(gaps: DataFrame, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """(b, diff): AUC difference of every replicate in which both classes appear."""
    drawn = gaps.select(
        "cliente_id", "y", "gap", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b")
    ).select("b", "y", "gap", poisson_weight("cliente_id", "b", seed).alias("w"))
    positive, negative = F.col("w") * F.col("y"), F.col("w") * (1 - F.col("y"))
    sums = drawn.groupBy("b").agg(
        F.sum(positive).alias("p"),
        F.sum(negative).alias("n"),
        F.sum(positive * F.col("gap")).alias("gap_p"),
        F.sum(negative * F.col("gap")).alias("gap_n"),
    )
    exact = auc_difference(gaps).select("auc_diff")
    return (
        sums.where((F.col("p") > 0) & (F.col("n") > 0))
        .crossJoin(F.broadcast(exact))
        .select("b", (F.col("gap_p") / F.col("p") + F.col("gap_n") / F.col("n") - F.col("auc_diff")).alias("diff"))
    )
