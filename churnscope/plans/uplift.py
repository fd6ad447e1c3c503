"""Campaign uplift: a T-learner on the randomised retention waves.

The arms come from the campaign assignment table, not a simulated coin, and
both arm models are fitted on train accounts only, so no test account is
scored by a model that saw it.
"""

from __future__ import annotations

import decimal
import threading
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.features import uplift_class
from churnscope.operators.distribution import equal_width_bin
from churnscope.operators.running import row_positions, running_totals
from churnscope.plans.features import feature_table
from churnscope.plans.models import (
    SEED,
    UPLIFT_GB,
    ModelStore,
    assembler,
    fit_together,
    input_fingerprint,
    month_feature_rows,
    probability_of_churn,
    sized,
    with_split,
)
from churnscope.plans.survival import campaign_outcomes
from churnscope.schema import FEATURE_RULES, FEATURES
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.accounts import clean_accounts, resolve_month
from churnscope.sources.catalog import Tables

DEFAULT_CAMPAIGN = "retencion_ola_1"
TREATMENT, CONTROL = "tratamiento", "control"
ALL_TYPES = "Todos"
RANDOM_ORDERS = 1000
#: Default budget of a campaign, as a share of offers to everybody.
BUDGET_SHARE = 0.05
#: How often what is left of a budget is offered to accounts that still fit.
BUDGET_ROUNDS = 3


def campaign_rows(tables: Tables, campaign: str) -> DataFrame:
    """Assigned accounts of one campaign with their feature row of the
    assignment month, the arm and the observed outcome y."""
    outcomes = campaign_outcomes(tables).where(F.col("campaign") == F.lit(campaign))
    months = [r[0] for r in outcomes.select("assigned_month").distinct().collect()]
    clean = clean_accounts(tables.raw_accounts()).where(F.col("snapshot_month").isin(months))
    feats = feature_table(clean, keys=["snapshot_month"], materialize=True).na.fill(0, FEATURES)
    joined = outcomes.select("cliente_id", "arm", "assigned_month", "y").join(
        feats.withColumnRenamed("snapshot_month", "assigned_month"), ["cliente_id", "assigned_month"], "inner"
    )
    return with_split(joined, label="y")


class ArmModels:
    """Fits (or reloads) one churn model per arm of a campaign."""

    def __init__(self, spark: SparkSession, tables_dir: str, store_dir: str | None = None, campaign: str = DEFAULT_CAMPAIGN):
        checkpoint_root(spark)
        self.tables = Tables(spark, tables_dir)
        self.campaign = campaign
        self.store = ModelStore(spark, store_dir)
        self.fingerprint = input_fingerprint(spark, [self.tables.path("accounts"), self.tables.path("campaign_assignments")])
        self._rows: DataFrame | None = None
        self._rows_lock = threading.Lock()

    @property
    def rows(self) -> DataFrame:
        """The campaign's accounts with arm, outcome y and split."""
        with self._rows_lock:
            if self._rows is None:
                self._rows = campaign_rows(self.tables, self.campaign).checkpoint()
            return self._rows

    def _model(self, arm: str) -> PipelineModel:
        def fit():
            train = self.rows.where(F.col("split") == "train").withColumn("label", F.col("y").cast("double"))
            est = GBTClassifier(seed=SEED, **UPLIFT_GB)
            return Pipeline(stages=[assembler(), est]).fit(sized(train.where(F.col("arm") == arm)))

        key = {"campaign": self.campaign, "input": self.fingerprint, "features": FEATURES, "rules": FEATURE_RULES, **UPLIFT_GB}
        return self.store.get_or_fit(f"uplift_{arm}", key, fit)

    def score(self, accounts: DataFrame) -> DataFrame:
        """``accounts`` with p_treat, p_control and uplift, their difference."""
        made = ["features", "rawPrediction", "probability", "prediction"]
        fitted = fit_together(accounts.sparkSession, [partial(self._model, arm) for arm in (TREATMENT, CONTROL)])
        for model, name in zip(fitted, ("p_treat", "p_control")):
            accounts = model.transform(accounts).withColumn(name, probability_of_churn()).drop(*made)
        return accounts.withColumn("uplift", F.col("p_control") - F.col("p_treat"))

    def test_scores(self) -> DataFrame:
        return self.score(self.rows.where(F.col("split") == "test"))


def uplift_scores(spark: SparkSession, tables_dir: str, store_dir: str | None = None, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    """Per test account: arm, p_treat, p_control and uplift = p_control - p_treat."""
    return ArmModels(spark, tables_dir, store_dir, campaign).test_scores().select("cliente_id", "arm", "p_treat", "p_control", "uplift")


def uplift_tlearner(spark: SparkSession, tables_dir: str, store_dir: str | None = None, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    return uplift_scores(spark, tables_dir, store_dir, campaign)


def uplift_kpis_of(scores: DataFrame) -> DataFrame:
    return scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("uplift").alias("uplift_medio"),
        F.count_if(F.col("uplift") > 0.05).alias("n_persuadibles"),
        F.count_if(F.col("uplift") <= 0).alias("n_no_intervenir"),
    )


def uplift_kpis(spark: SparkSession, tables_dir: str, store_dir: str | None = None, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    return uplift_kpis_of(uplift_scores(spark, tables_dir, store_dir, campaign))


def uplift_histogram_of(scores: DataFrame, bins: int = 25) -> DataFrame:
    """Accounts per bin of uplift, split into those the campaign helps and the
    others; both groups share the bins, empty ones included."""
    helped, others = "Positivo (intervención ayuda)", "Nulo/negativo"
    lo, hi = scores.agg(F.min("uplift"), F.max("uplift")).first()
    if lo is None:
        return scores.sparkSession.createDataFrame([], "grupo string, bin int, lo double, hi double, n bigint")
    counts = scores.groupBy(
        F.when(F.col("uplift") > 0, helped).otherwise(others).alias("grupo"),
        equal_width_bin(F.col("uplift"), F.lit(lo), F.lit(hi), bins).alias("bin"),
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = scores.sparkSession.createDataFrame([(g, b, lo, hi) for g in (helped, others) for b in range(bins)], "grupo string, bin int, lo double, hi double")
    return cells.join(F.broadcast(counts), ["grupo", "bin"], "left").na.fill(0, ["n"])


def uplift_histogram(spark: SparkSession, tables_dir: str, store_dir: str | None = None, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    return uplift_histogram_of(uplift_scores(spark, tables_dir, store_dir, campaign))


def uplift_gain_of(scores: DataFrame) -> DataFrame:
    """Cumulative uplift of the top pct % by uplift against random targeting.

    Accounts are ranked by uplift (ties by key) with the two-level running
    count; the 101 cut-offs are conditional sums of a single aggregate.
    """
    ranked = row_positions(scores.withColumn("_all", F.lit(1)), ["_all"], ["uplift", "cliente_id"], descending=[True, False], name="pos")
    n, total = scores.agg(F.count(F.lit(1)), F.sum("uplift")).first()
    n = n or 0
    total = total or 0.0
    ks = [(pct, (pct * n) // 100) for pct in range(101)]
    sums = ranked.agg(*[F.sum(F.when(F.col("pos") <= k, F.col("uplift")).otherwise(0.0)).alias(f"s{pct}") for pct, k in ks])
    rows = F.array(
        *[
            F.struct(
                F.lit(pct).alias("pct"),
                F.lit(k).cast("bigint").alias("k"),
                F.coalesce(F.col(f"s{pct}"), F.lit(0.0)).alias("cum_uplift"),
                F.lit(total * k / n if n else 0.0).alias("cum_random"),
            )
            for pct, k in ks
        ]
    )
    return sums.select(F.inline(rows))


def uplift_gain(spark: SparkSession, tables_dir: str, store_dir: str | None = None, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    return uplift_gain_of(uplift_scores(spark, tables_dir, store_dir, campaign))


def observed_uplift_of(scores: DataFrame, orders: int = RANDOM_ORDERS, seed: int = SEED) -> DataFrame:
    """Churners avoided among the first pct % of accounts by estimated uplift,
    from observed churn, against random order.

    ``scores`` has cliente_id, uplift, arm and y. Positions are running counts
    over all accounts; each percent is then one row of four counts (arm by
    outcome). What a random order puts first is a draw from these four kinds
    without replacement, so the band needs no order of the accounts themselves.
    """
    spark = scores.sparkSession
    ranked = row_positions(scores.withColumn("_all", F.lit(1)), ["_all"], ["uplift", "cliente_id"], descending=[True, False], name="pos")
    treated, left = F.col("arm") == TREATMENT, F.col("y") == 1
    kinds = [treated & left, treated & ~left, ~treated & left, ~treated & ~left]
    n = ranked.count()
    pct = F.expr(f"(100 * pos + {n} - 1) div {max(n, 1)}").alias("pct")
    at_pct = np.zeros((101, 4), np.int64)
    for row in ranked.groupBy(pct).agg(*[F.count_if(kind) for kind in kinds]).collect():
        at_pct[row[0]] = row[1:]
    first = at_pct.cumsum(axis=0)
    avoided, draws = _avoided(first), np.random.default_rng(seed)
    rows = []
    for p in range(101):
        k = p * n // 100
        low, high = np.quantile(_avoided(draws.multivariate_hypergeometric(first[-1], k, orders, "marginals")), [0.025, 0.975], method="inverted_cdf")
        rows.append((p, k, float(avoided[p]), float(avoided[-1] * k / n) if n else 0.0, float(low), float(high)))
    return spark.createDataFrame(rows, "pct int, k bigint, evitados double, azar double, banda_baja double, banda_alta double")


def _avoided(counts: np.ndarray) -> np.ndarray:
    """Churners avoided among the treated, as the control arm would have it."""
    churned_t, stayed_t, churned_c, stayed_c = counts.T
    n_t, n_c = churned_t + stayed_t, churned_c + stayed_c
    return np.where((n_t > 0) & (n_c > 0), churned_c * n_t / np.maximum(n_c, 1) - churned_t, 0.0)


def uplift_observed(spark: SparkSession, tables_dir: str, store_dir: str | None = None, campaign: str = DEFAULT_CAMPAIGN) -> DataFrame:
    """Whether contacting accounts in order of estimated uplift would have kept
    more of them than random order, with the band that chance alone gives."""
    scores = ArmModels(spark, tables_dir, store_dir, campaign).test_scores()
    return observed_uplift_of(scores.select("cliente_id", "uplift", "arm", "y"))


def within_budget(accounts: DataFrame, budget: float, rounds: int = BUDGET_ROUNDS) -> DataFrame:
    """``accounts`` (cliente_id, valor, coste) with elegido, true for those that
    together are worth most within ``budget``.

    Accounts are taken in order of value per cost while the running cost fits, so
    no other choice is worth more than this one and one further account. What is
    left of the budget then goes, in the same order, to accounts that still fit.
    Costs are summed as decimals, so the choice never goes over the budget.
    """
    cost = F.col("coste").cast("decimal(28,6)").alias("_cost")
    left = decimal.Decimal(budget).quantize(decimal.Decimal("0.000001"), decimal.ROUND_FLOOR)
    open_rows = accounts.where((F.col("valor") > 0) & (F.col("coste") > 0)).select(
        "cliente_id", (F.col("valor") / F.col("coste")).alias("_worth"), cost, F.lit(1).alias("_all")
    )
    chosen = open_rows.select("cliente_id").limit(0)
    for _ in range(rounds):
        fits = running_totals(open_rows.where(F.col("_cost") <= F.lit(left)), ["_all"], ["_worth", "cliente_id"], ["_cost"], descending=[True, False])
        fits = fits.withColumn("taken", F.col("cum__cost") <= F.lit(left)).checkpoint()
        spent, skipped = fits.agg(F.sum(F.when(F.col("taken"), F.col("_cost"))), F.count_if(~F.col("taken"))).first()
        chosen = chosen.union(fits.where("taken").select("cliente_id"))
        if not spent or not skipped:
            break
        left -= spent
        open_rows = fits.where("not taken").select(*open_rows.columns)
    return accounts.join(chosen.withColumn("_chosen", F.lit(True)), "cliente_id", "left").withColumn(
        "elegido", F.coalesce("_chosen", F.lit(False))
    ).drop("_chosen")


def campaign_plan(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None, budget: float | None = None,
                  campaign: str = DEFAULT_CAMPAIGN, out_path: str | None = None) -> DataFrame:
    """Which active accounts of month M (default the latest) get the next offer,
    one free month, so that it saves most value within the budget.

    An offer costs the account's monthly revenue and is worth its estimated
    uplift, learned from ``campaign``, times its lifetime value. The budget
    defaults to 5 % of what offers to all accounts would cost. The chosen accounts
    are written to ``out_path``.
    """
    models = ArmModels(spark, tables_dir, store_dir, campaign)
    rows = month_feature_rows(models.tables, resolve_month(models.tables.raw_accounts(), month)).where(F.col("churn") == 0)
    valued = models.score(rows).select(
        "cliente_id", "uplift", (F.col("uplift") * F.col("ltv_estimado")).alias("valor"), F.col("mrr").alias("coste")
    ).checkpoint()
    if budget is None:
        budget = BUDGET_SHARE * (valued.agg(F.sum("coste")).first()[0] or 0.0)
    plan = within_budget(valued, budget).checkpoint()
    plan.where("elegido").write.mode("overwrite").parquet(out_path or fresh_work_path(spark, "campaign_list"))
    return plan


def uplift_table(spark: SparkSession, tables_dir: str, store_dir: str | None = None, campaign: str = DEFAULT_CAMPAIGN,
                 tipo: str = ALL_TYPES, out_path: str | None = None) -> DataFrame:
    """Per-account uplift list with both arms' probabilities and the class."""
    models = ArmModels(spark, tables_dir, store_dir, campaign)
    feats = models.rows.select("cliente_id", "segmento", "region", "ltv_estimado", "mrr")
    table = models.test_scores().select("cliente_id", "uplift", "p_control", "p_treat").join(feats, "cliente_id").select(
        "cliente_id",
        "segmento",
        "region",
        F.col("uplift").alias("uplift_score"),
        F.col("p_control").alias("p_churn_control"),
        F.col("p_treat").alias("p_churn_tratado"),
        uplift_class(F.col("uplift")).alias("tipo_cliente"),
        "ltv_estimado",
        "mrr",
    )
    if tipo != ALL_TYPES:
        table = table.where(F.col("tipo_cliente") == F.lit(tipo))
    out_path = out_path or fresh_work_path(spark, "uplift_table")
    table.orderBy(F.col("uplift_score").desc(), "cliente_id").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
