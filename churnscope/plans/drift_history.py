"""Drift over many months: distributions compared from stored summaries, the days
on which scores shifted, and the standing test of champion against challenger."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.features import psi_label
from churnscope.operators.bootstrap import ranking_gaps
from churnscope.operators.change_points import stretches
from churnscope.operators.distribution_summary import largest_difference, summarise
from churnscope.operators.drift import EMPTY_SHARE, PSI_BINS, psi_bin
from churnscope.plans.features import feature_table
from churnscope.plans.monitoring import paired_rows
from churnscope.plans.scoring import champion_ids
from churnscope.schema import FEATURES
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.accounts import clean_accounts, clean_month
from churnscope.sources.catalog import Tables
from churnscope.sources.monthly_store import MonthlyStore

#: Cost of a further stretch of days, per logarithm of the number of scores.
STRETCH_COST = 5.0
#: Variance that AUC differences between models are expected to have.
EXPECTED_VARIANCE = 0.0004
#: Evidence needed to promote a challenger: under equal models, at most one
#: history in so many ever reaches it.
NEEDED_EVIDENCE = 20
KEEP, PROMOTE = "Mantener Champion", "Evaluar promoción del Challenger"


def snapshot_months(tables: Tables) -> list[dt.date]:
    return sorted(r[0] for r in tables.raw_accounts().select("snapshot_month").distinct().collect())


def _month_summary(tables: Tables, month: dt.date) -> DataFrame:
    rows = feature_table(clean_month(clean_accounts(tables.raw_accounts()), month), materialize=True)
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("value")) for f in FEATURES])
    return summarise(rows.select(F.inline(values)), ["feature"]).select(F.lit(month).alias("periodo"), "feature", "n", "points")


def drift_between_months(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """How far every model feature's distribution differs between any two months.

    Each month is read once and leaves a summary of fixed size per feature in
    ``store_dir``. Months are compared from the summaries alone, so with the same
    folder a later call reads only months that are new.
    """
    checkpoint_root(spark)
    tables = Tables(spark, tables_dir)
    months = snapshot_months(tables)
    schema = "periodo date, feature string, n bigint, points array<struct<value double, below bigint, upto bigint>>"
    store = MonthlyStore(spark, store_dir or fresh_work_path(spark, "feature_summaries"), schema)
    store.add(months, lambda month: _month_summary(tables, month))
    pairs = spark.createDataFrame(list(combinations(months, 2)), "periodo_a date, periodo_b date")
    sides = store.read(months)
    a = sides.select(F.col("periodo").alias("periodo_a"), "feature", F.col("n").alias("n_a"), F.col("points").alias("points_a"))
    b = sides.select(F.col("periodo").alias("periodo_b"), "feature", F.col("n").alias("n_b"), F.col("points").alias("points_b"))
    # One row per feature and pair of months, however many accounts there are.
    statistic = F.udf(lambda *summaries: largest_difference(*summaries), "double")
    return a.join(F.broadcast(pairs), "periodo_a").join(b, ["periodo_b", "feature"]).select(
        "feature", "periodo_a", "periodo_b", "n_a", "n_b", statistic("points_a", "n_a", "points_b", "n_b").alias("ks_stat")
    )


def _month_evidence(tables: Tables, month: dt.date) -> DataFrame:
    """n, auc_diff and its variance e for the accounts that both models scored."""
    gaps = ranking_gaps(paired_rows(tables, month))
    left = F.col("y") == 1

    def of_class(member: F.Column) -> F.Column:
        gap = F.when(member, F.col("gap"))
        return F.when(F.count(gap) > 1, F.var_samp(gap) / F.count(gap))

    error = of_class(left) + of_class(~left)
    row = gaps.agg(F.count(F.lit(1)).alias("n"), F.avg(F.when(left, F.col("gap"))).alias("diff"), error.alias("e"))
    return row.where("n > 0").select(F.lit(month).alias("periodo"), "n", F.when(F.col("e").isNotNull(), F.col("diff")).alias("auc_diff"), "e")


def sequential_test(evidence: DataFrame) -> DataFrame:
    """Test after every month on all months so far, from rows of periodo, n,
    auc_diff and its variance e.

    The evidence is a ratio of likelihoods: differences between models as they are
    expected to be, against none. Without a difference it stays below any bound
    with the same probability however often it is looked at.
    """
    so_far = Window.orderBy("periodo").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    counts = F.col("e") > 0
    information = F.coalesce(F.sum(F.when(counts, 1 / F.col("e"))).over(so_far), F.lit(0.0))
    difference = F.coalesce(F.sum(F.when(counts, F.col("auc_diff") / F.col("e"))).over(so_far), F.lit(0.0))
    spread = 1 + information * EXPECTED_VARIANCE
    ln_evidence = difference * difference * EXPECTED_VARIANCE / (2 * spread) - F.ln(spread) / 2
    tested = evidence.withColumn("ln_evidencia", ln_evidence).withColumn("_better", difference < 0)
    reached = F.max((F.col("ln_evidencia") >= math.log(NEEDED_EVIDENCE)) & F.col("_better")).over(so_far)
    return tested.select(
        "periodo", "n", "auc_diff", F.sqrt("e").alias("error_std"), "ln_evidencia", F.when(reached, PROMOTE).otherwise(KEEP).alias("decision")
    )


def champion_history_test(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Champion against challenger after every month, on all evidence so far.

    Each month's evidence is kept in ``store_dir``; with the same folder, a later
    call reads only the scores of new months.
    """
    checkpoint_root(spark)
    tables = Tables(spark, tables_dir)
    months = snapshot_months(tables)
    store = MonthlyStore(spark, store_dir or fresh_work_path(spark, "champion_evidence"), "periodo date, n bigint, auc_diff double, e double")
    store.add(months, lambda month: _month_evidence(tables, month))
    return sequential_test(store.read(months))


def shifts_of(scores: DataFrame) -> DataFrame:
    """Stretches of days with the same distribution of scores, from rows of
    score_id, scored_at and score. Only one row per day and bin leaves Spark."""
    valid = scores.where(F.col("score").between(0, 1) & ~F.isnan("score"))
    once = valid.groupBy("score_id").agg(F.first("scored_at").alias("at"), F.first("score").alias("score"))
    cells = once.groupBy(F.to_date("at").alias("day"), psi_bin(F.col("score")).alias("bin")).agg(F.count(F.lit(1)), F.sum("score")).collect()
    days = sorted({r[0] for r in cells})
    place = {day: i for i, day in enumerate(days)}
    counts, sums = np.zeros((len(days), PSI_BINS)), np.zeros(len(days))
    for day, bin_, n, total in sorted(cells):
        counts[place[day], bin_] = n
        sums[place[day]] += total
    starts = stretches(counts, STRETCH_COST * math.log(max(counts.sum(), 1)))
    rows, before = [], None
    for a, b in zip(starts, [*starts[1:], len(days)]):
        inside = counts[a:b].sum(axis=0)
        share = np.where(inside > 0, inside / inside.sum(), EMPTY_SHARE)
        psi = None if before is None else float(((share - before) * np.log(share / before)).sum())
        rows.append((days[a], days[b - 1], int(inside.sum()), float(sums[a:b].sum() / inside.sum()), psi))
        before = share
    table = scores.sparkSession.createDataFrame(rows, "desde date, hasta date, n bigint, score_medio double, psi double")
    return table.withColumn("etiqueta", F.when(F.col("psi").isNotNull(), psi_label(F.col("psi"))))


def score_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which the distribution of champion scores shifted, to date a
    drift alert."""
    tables = Tables(spark, tables_dir)
    return shifts_of(tables.score_log().where(F.col("model_id").isin(champion_ids(tables))))
