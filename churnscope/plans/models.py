"""Churn models on Spark MLlib: split, scaler, boosted trees, forest,
logistic regression, blend, out-of-fold calibration, two-stage rescoring,
survival-time regression, scoring and microsegments.

Fitted models are persisted as ``PipelineModel`` folders in a model store;
every job that needs a model reloads it from there instead of refitting, so
training runs once per input version and setting.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import threading
from collections.abc import Callable
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.classification import auc_roc, average_precision
from churnscope.operators.clustering import best_clusters, nearest
from churnscope.operators.running import row_positions
from churnscope.plans.features import feature_table
from churnscope.plans.scoring import evaluation_rows_for, with_quadrant_and_decile
from churnscope.schema import FEATURE_RULES, FEATURES, RISK_THRESHOLD
from churnscope.sources.accounts import clean_accounts, clean_month, resolve_month
from churnscope.session import checkpoint_root, fresh_work_path, work_path
from churnscope.sources.catalog import Tables

SEED = 42
TEST_SHARE = 0.25

# Learner settings of the churn ensemble and the auxiliary models.
GB = dict(maxIter=300, maxDepth=4, stepSize=0.05, subsamplingRate=0.8, minInstancesPerNode=20)
RF = dict(numTrees=300, maxDepth=8, minInstancesPerNode=10, featureSubsetStrategy="sqrt")
OOF_GB = dict(maxIter=100, maxDepth=3, stepSize=0.1)
GB2 = dict(maxIter=200, maxDepth=3, stepSize=0.08)
SURVIVAL_GB = dict(maxIter=200, maxDepth=3, stepSize=0.05)
# An arm has far fewer accounts than a month: small steps on row samples and
# leaves of 20 accounts keep noise of single accounts out of the difference.
UPLIFT_GB = dict(maxIter=200, maxDepth=3, stepSize=0.02, subsamplingRate=0.7, minInstancesPerNode=20)
LR_C = 1.0
BLEND = {"gb": 0.45, "rf": 0.40, "lr": 0.15}
OOF_FOLDS = 5
KMEANS_K = 4
KMEANS_STARTS = 10
CLUSTER_COLUMNS = ["churn_score", "ltv_estimado", "engagement_score", "friccion_score", "delta_nps"]
#: Below the first number more tasks cost more than they save; above the second a
#: task's rows no longer fit in its memory.
MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK = 20_000, 200_000
#: Independent models trained at the same time.
FITS_AT_ONCE = 4


# ---- model store ------------------------------------------------------------


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of the input files: a new export gives
    a new fingerprint and so a new model version."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        it = fs.listFiles(hp, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


class ModelStore:
    """Persisted fitted pipelines under one folder, one sub-folder per
    (name, input fingerprint, settings)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or work_path(spark, "models")).rstrip("/")
        self._loaded: dict[str, PipelineModel] = {}

    def _path(self, name: str, key: dict) -> str:
        digest = hashlib.sha1(json.dumps(key, sort_keys=True, default=str).encode()).hexdigest()[:16]
        return f"{self.root}/{name}-{digest}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(f"{path}/metadata/_SUCCESS")
        return hp.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)

    def get_or_fit(self, name: str, key: dict, fit: Callable[[], PipelineModel]) -> PipelineModel:
        path = self._path(name, key)
        if path not in self._loaded:
            if not self._exists(path):
                fit().write().overwrite().save(path)
            self._loaded[path] = PipelineModel.load(path)
        return self._loaded[path]

    def path_of(self, name: str, key: dict) -> str:
        return self._path(name, key)


# ---- training data ----------------------------------------------------------


def with_split(df: DataFrame, label: str = "churn", test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add split = 'test' / 'train', stratified by ``label``.

    Accounts are ordered within their class by a hash of (cliente_id, seed);
    the first round(share * class size) are test. The order depends only on
    the key and the seed, never on row order or partitioning.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.col("cliente_id"), F.lit(seed)))
    ranked = row_positions(hashed, [label], ["_h", "cliente_id"], name="_pos")
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quota = None
    for cls, n in sizes.items():
        q = F.lit(int(math.floor(test_share * n + 0.5)))
        cond = F.col(label) == F.lit(cls) if cls is not None else F.col(label).isNull()
        quota = F.when(cond, q) if quota is None else quota.when(cond, q)
    quota = quota if quota is not None else F.lit(0)
    return ranked.withColumn("split", F.when(F.col("_pos") <= quota, "test").otherwise("train")).drop("_h", "_pos")


def training_month(tables: Tables, month=None) -> dt.date:
    return resolve_month(tables.raw_accounts(), month, default="earliest")


def model_matrix_columns(df: DataFrame) -> DataFrame:
    """FEATURES ready for the learners: a feature absent from the input
    enters as 0 (decided when the plan is built), and nulls become 0."""
    missing = [f for f in FEATURES if f not in df.columns]
    if missing:
        df = df.select("*", *[F.lit(0).alias(f) for f in missing])
    return df.na.fill(0, FEATURES)


def month_feature_rows(tables: Tables, month: dt.date) -> DataFrame:
    feats = feature_table(clean_month(clean_accounts(tables.raw_accounts()), month), materialize=True)
    return model_matrix_columns(feats)


def training_rows(tables: Tables, month=None) -> DataFrame:
    """Feature rows of the training month with the stratified split."""
    return with_split(month_feature_rows(tables, training_month(tables, month)))


def training_tasks(rows: int, cores: int) -> int:
    """Parts of a training input: one if it is small, since tree learners run several
    jobs per round, else as many for each core."""
    if rows <= MIN_ROWS_PER_TASK * cores:
        return max(1, math.ceil(rows / MIN_ROWS_PER_TASK))
    return cores * math.ceil(rows / (MAX_ROWS_PER_TASK * cores))


def sized(df: DataFrame) -> DataFrame:
    """Training input in as many parts as its rows and the cluster's cores ask for."""
    return df.repartition(training_tasks(df.count(), df.sparkSession.sparkContext.defaultParallelism))


def fit_together(spark: SparkSession, fits: list[Callable], at_once: int = FITS_AT_ONCE) -> list:
    """Results of independent fits, in their order. A learner runs many short jobs one
    after the other; those of several learners fill the cores together."""
    with ThreadPool(at_once) as pool:
        return pool.map(lambda fit: fit(), [inheritable_thread_target(spark)(fit) for fit in fits], chunksize=1)


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def probability_of_churn(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def standardizer(train: DataFrame) -> SQLTransformer:
    """A persisted scaler: z = (x - mean) / std with train-split statistics
    (population std; z = 0 when std is 0), as a SQL stage of the pipeline."""
    row = train.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in FEATURES],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in FEATURES],
    ).first()
    exprs = []
    for f in FEATURES:
        m, s = row[f"m_{f}"] or 0.0, row[f"s_{f}"] or 0.0
        z = f"(CAST({f} AS DOUBLE) - ({m!r})) / ({s!r})" if s > 0 else "0.0D"
        exprs.append(f"{z} AS z_{f}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def scaler_stats(train: DataFrame) -> DataFrame:
    """Train-split mean and population std of each feature, one row each."""
    row = train.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in FEATURES],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in FEATURES],
    )
    return row.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std")) for f in FEATURES]
            )
        )
    )


# ---- fitting ----------------------------------------------------------------


class ChurnModels:
    """Fits (or reloads) the models of one training month."""

    def __init__(self, spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.month = training_month(self.tables, month)
        self.store = ModelStore(spark, store_dir)
        checkpoint_root(spark)
        self.fingerprint = input_fingerprint(spark, [self.tables.path("accounts")])
        self._rows: DataFrame | None = None
        self._rows_lock = threading.Lock()

    def key(self, **settings) -> dict:
        return {"month": self.month.isoformat(), "input": self.fingerprint, "features": FEATURES, "rules": FEATURE_RULES, **settings}

    @property
    def rows(self) -> DataFrame:
        """Training-month feature rows with split, materialised once per job
        as a reliable checkpoint (lineage cut, survives executor loss)."""
        with self._rows_lock:
            if self._rows is None:
                self._rows = training_rows(self.tables, self.month).checkpoint()
            return self._rows

    def prepare(self, *names: str) -> None:
        """Fit or load the named models, several at a time."""
        fit_together(self.spark, [getattr(self, name) for name in names])

    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def _labelled(self, df: DataFrame, label: str = "churn") -> DataFrame:
        return df.withColumn("label", F.col(label).cast("double"))

    def gb(self) -> PipelineModel:
        def fit():
            est = GBTClassifier(seed=SEED, **GB)
            return Pipeline(stages=[assembler(), est]).fit(sized(self._labelled(self.train())))
        return self.store.get_or_fit("gb", self.key(**GB), fit)

    def rf(self) -> PipelineModel:
        def fit():
            est = RandomForestClassifier(seed=SEED, **RF)
            return Pipeline(stages=[assembler(), est]).fit(sized(self._labelled(self.train())))
        return self.store.get_or_fit("rf", self.key(**RF), fit)

    def lr(self) -> PipelineModel:
        """L2 logistic regression on standardised features.

        sklearn's C penalises (1 / 2C) * |w|^2 against the summed log-loss;
        MLlib averages the log-loss, so regParam = 1 / (C * n_train).
        """
        def fit():
            train = self._labelled(self.train())
            n = train.count()
            scaler = standardizer(train)
            vec = VectorAssembler(inputCols=[f"z_{f}" for f in FEATURES], outputCol="features")
            est = LogisticRegression(
                regParam=1.0 / (LR_C * n), elasticNetParam=0.0, standardization=False,
                fitIntercept=True, maxIter=1000, tol=1e-12,
            )
            return Pipeline(stages=[scaler, vec, est]).fit(sized(train))
        return self.store.get_or_fit("lr", self.key(C=LR_C), fit)

    def oof_scores(self) -> DataFrame:
        """Out-of-fold boosted scores of the train split, five folds by key hash."""
        train = self._labelled(self.train()).withColumn(
            "fold", F.pmod(F.xxhash64(F.col("cliente_id"), F.lit(SEED + 1)), F.lit(OOF_FOLDS)).cast("int")
        )

        def model(k: int) -> PipelineModel:
            def fit():
                est = GBTClassifier(seed=SEED, **OOF_GB)
                return Pipeline(stages=[assembler(), est]).fit(sized(train.where(F.col("fold") != k)))
            return self.store.get_or_fit(f"oof{k}", self.key(fold=k, **OOF_GB), fit)

        fitted = fit_together(self.spark, [partial(model, k) for k in range(OOF_FOLDS)])
        parts = [
            m.transform(train.where(F.col("fold") == k)).select("cliente_id", "fold", probability_of_churn().alias("oof_score"), "churn")
            for k, m in enumerate(fitted)
        ]
        return reduce(DataFrame.unionByName, parts)

    def isotonic(self) -> PipelineModel:
        def fit():
            oof = self.oof_scores().select(
                F.col("oof_score").alias("features"), F.col("churn").cast("double").alias("label")
            )
            return Pipeline(stages=[IsotonicRegression(isotonic=True, featuresCol="features")]).fit(oof)
        return self.store.get_or_fit("isotonic", self.key(folds=OOF_FOLDS, **OOF_GB), fit)

    def gb2(self) -> PipelineModel:
        def fit():
            est = GBTClassifier(seed=SEED, **GB2)
            return Pipeline(stages=[assembler(), est]).fit(sized(self._labelled(self.train())))
        return self.store.get_or_fit("gb2", self.key(**GB2), fit)

    def survival(self) -> PipelineModel:
        def fit():
            train = self.train().withColumn("label", F.log1p(F.col("tiempo_al_evento")))
            est = GBTRegressor(seed=SEED, **SURVIVAL_GB)
            return Pipeline(stages=[assembler(), est]).fit(sized(train))
        return self.store.get_or_fit("survival", self.key(**SURVIVAL_GB), fit)


def with_score(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the churn probability of a fitted classifier pipeline as
    one more column."""
    return model.transform(rows).select(*rows.columns, probability_of_churn().alias(name))


def score_with(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """(cliente_id, name) churn probabilities of a fitted classifier pipeline."""
    return with_score(model, rows, name).select("cliente_id", name)


def with_blend(models: ChurnModels, rows: DataFrame) -> DataFrame:
    """``rows`` with gb, rf, lr and their weighted mean, in one pass."""
    models.prepare(*BLEND)
    for name in BLEND:
        rows = with_score(getattr(models, name)(), rows, name)
    blend = BLEND["gb"] * F.col("gb") + BLEND["rf"] * F.col("rf") + BLEND["lr"] * F.col("lr")
    return rows.withColumn("blend", blend)


def with_ensemble(models: ChurnModels, rows: DataFrame) -> DataFrame:
    """``rows`` with gb, rf, lr, blend and churn_score.

    churn_score is the blend through the isotonic map, clipped to [0, 1].
    Accounts that the map puts on one step share a score; ``blend`` orders them.
    """
    models.prepare(*BLEND, "isotonic")
    blended = with_blend(models, rows)
    mapped = models.isotonic().transform(blended.withColumn("features", F.col("blend")))
    calibrated = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction")))
    return mapped.select(*blended.columns, calibrated.alias("churn_score"))


def quality(rows: DataFrame) -> DataFrame:
    """(model, auc_roc, auc_pr, brier, n_test) of rows (model, y, score)."""
    auc = auc_roc(rows).select("model", "auc_roc")
    errors = rows.groupBy("model").agg(
        F.avg(F.pow(F.col("score") - F.col("y"), 2)).alias("brier"), F.count(F.lit(1)).alias("n_test")
    )
    return auc.join(average_precision(rows), "model").join(errors, "model")


# ---- registered jobs ----------------------------------------------------------


def stratified_split(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return training_rows(tables, month).select("cliente_id", "churn", "split")


def standardize(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Per (account, feature): raw value, train mean and std, and z."""
    tables = Tables(spark, tables_dir)
    rows = training_rows(tables, month)
    stats = scaler_stats(rows.where(F.col("split") == "train"))
    long = rows.select(
        "cliente_id",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])),
    )
    # 29 rows of statistics: bounded broadcast.
    joined = long.join(F.broadcast(stats), "feature")
    z = F.when(F.col("std") > 0, (F.col("value") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    return joined.select("cliente_id", "feature", "value", "mean", "std", z.alias("z"))


def _test_scores(spark, tables_dir, store_dir, month, which: str) -> DataFrame:
    models = ChurnModels(spark, tables_dir, store_dir, month)
    model = getattr(models, which)()
    return score_with(model, models.test(), "score")


def train_gbt(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    return _test_scores(spark, tables_dir, store_dir, month, "gb")


def train_rf(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    return _test_scores(spark, tables_dir, store_dir, month, "rf")


def train_lr(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    return _test_scores(spark, tables_dir, store_dir, month, "lr")


def blend_scores(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    models = ChurnModels(spark, tables_dir, store_dir, month)
    return with_blend(models, models.test()).select("cliente_id", "gb", "rf", "lr", "blend")


def oof_scores(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    return ChurnModels(spark, tables_dir, store_dir, month).oof_scores().select("cliente_id", "fold", "oof_score")


def two_stage_of(models: ChurnModels) -> DataFrame:
    """Test accounts with the forest's score, rescored as 0.4 rf + 0.6 gb2 where
    rf > 0.25 when more than 20 test accounts are that risky."""
    models.prepare("gb2", "rf")
    both = with_score(models.gb2(), with_score(models.rf(), models.test(), "rf"), "gb2").select("cliente_id", "rf", "gb2")
    risky = F.col("rf") > 0.25
    n_risky = both.where(risky).count()
    score = F.when(F.lit(n_risky > 20) & risky, 0.4 * F.col("rf") + 0.6 * F.col("gb2")).otherwise(F.col("rf"))
    return both.withColumn("score", score)


def two_stage(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    return two_stage_of(ChurnModels(spark, tables_dir, store_dir, month))


def survival_risk_of(models: ChurnModels) -> DataFrame:
    """Test accounts with the predicted log time to churn and the risk
    1 - min-max scaled prediction."""
    pred = models.survival().transform(models.test()).select("cliente_id", F.col("prediction").alias("pred"))
    lo, hi = pred.agg(F.min("pred"), F.max("pred")).first()
    lo = 0.0 if lo is None else lo
    hi = 0.0 if hi is None else hi
    risk = 1.0 - (F.col("pred") - F.lit(lo)) / F.lit(hi - lo + 1e-9)
    return pred.withColumn("risk", risk)


def survival_risk(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    return survival_risk_of(ChurnModels(spark, tables_dir, store_dir, month))


def train_churn_models(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    """Fit and persist the ensemble; test-split quality of its members, of their
    blend and of the calibrated score."""
    models = ChurnModels(spark, tables_dir, store_dir, month)
    scored = with_ensemble(models, models.test())
    columns = {"gb": "gb", "rf": "rf", "lr": "lr", "blend": "blend", "ensemble": "churn_score"}
    pairs = [F.struct(F.lit(name).alias("model"), F.col(column).alias("score")) for name, column in columns.items()]
    return quality(scored.select("cliente_id", F.col("churn").alias("y"), F.inline(F.array(*pairs))).checkpoint())


def calibrated_scores(spark: SparkSession, tables_dir: str, reference_month=None, month=None) -> DataFrame:
    """Isotonic map of champion scores fitted on labelled month R, applied to M."""
    tables = Tables(spark, tables_dir)
    raw = tables.raw_accounts()
    r = resolve_month(raw, reference_month, default="earliest")
    m = resolve_month(raw, month)
    ref = evaluation_rows_for(tables, r).where(F.col("model") == "champion")
    iso = IsotonicRegression(isotonic=True, featuresCol="features").fit(
        ref.select(F.col("score").alias("features"), F.col("y").cast("double").alias("label"))
    )
    cur = evaluation_rows_for(tables, m).where(F.col("model") == "champion")
    return iso.transform(cur.withColumn("features", F.col("score"))).select(
        "cliente_id", "score", F.col("prediction").alias("calibrated")
    )


# ---- scoring and microsegments -------------------------------------------------


def first_centres(points: DataFrame, seed: int) -> np.ndarray:
    """Where k-means begins, for each of its starts."""
    vectors = points.select(array_to_vector("x").alias("features"))
    starts = [KMeans(k=KMEANS_K, seed=seed + start, maxIter=0) for start in range(KMEANS_STARTS)]
    found = [model.clusterCenters() for model in fit_together(points.sparkSession, [partial(start.fit, vectors) for start in starts])]
    # With fewer different points than clusters the rest repeat the first centre and stay empty.
    return np.array([centres + centres[:1] * (KMEANS_K - len(centres)) for centres in found])


def microsegment_labels(scored: DataFrame, seed: int = SEED) -> tuple[DataFrame, float | None]:
    """(cliente_id, microsegmento, wcss) for rows with churn_score >= 0.40.

    The five profile columns are standardised over the clustered rows
    (population std, nulls as 0); k-means with 10 seeds keeps the run of
    lowest within-cluster sum of squares; labels are renumbered 0..3 by mean
    churn_score. Fewer than four risky rows: no clustering, all -1.
    """
    risky = scored.where(F.col("churn_score") >= RISK_THRESHOLD).select(
        "cliente_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CLUSTER_COLUMNS]
    ).checkpoint()
    n = risky.count()
    if n < KMEANS_K:
        return risky.select("cliente_id", F.lit(-1).alias("microsegmento")), None
    stats = risky.agg(*[F.avg(c).alias(f"m_{c}") for c in CLUSTER_COLUMNS], *[F.stddev_pop(c).alias(f"s_{c}") for c in CLUSTER_COLUMNS]).first()
    zs = []
    for c in CLUSTER_COLUMNS:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"] or 0.0
        zs.append((F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0))
    points = risky.select("cliente_id", "churn_score", F.array(*zs).alias("x")).checkpoint()
    centres, best_cost = best_clusters(points, first_centres(points, seed))
    assigned = points.select("cliente_id", "churn_score", nearest("x", centres).alias("_c"))
    order = assigned.groupBy("_c").agg(F.avg("churn_score").alias("_m")).orderBy("_m", "_c").collect()
    relabel = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r["_c"]), F.lit(i))])
    return assigned.select("cliente_id", relabel[F.col("_c")].cast("int").alias("microsegmento")), best_cost


def with_microsegments(scored: DataFrame) -> DataFrame:
    labels, _ = microsegment_labels(scored)
    return scored.join(labels, "cliente_id", "left").withColumn(
        "microsegmento", F.coalesce(F.col("microsegmento"), F.lit(-1)).cast("int")
    )


def ensemble_scored(models: ChurnModels, month=None) -> DataFrame:
    """Every feature row of month M scored by the persisted ensemble, with
    split, quadrant, decile and money at risk."""
    m = resolve_month(models.tables.raw_accounts(), month)
    scored = with_ensemble(models, month_feature_rows(models.tables, m)).drop(*BLEND, "blend")
    split = models.rows.select("cliente_id", "split")
    return with_quadrant_and_decile(scored.join(split, "cliente_id", "left").checkpoint())


def score_customers_of(models: ChurnModels, month=None) -> DataFrame:
    """Scored accounts of month M with their microsegment."""
    return with_microsegments(ensemble_scored(models, month).checkpoint())


def score_customers(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None, out_path: str | None = None) -> DataFrame:
    models = ChurnModels(spark, tables_dir, store_dir)
    scored = score_customers_of(models, month).select(
        "cliente_id", "split", "churn_score", "cuadrante", "decil_riesgo", "microsegmento", "mrr_en_riesgo"
    )
    out_path = out_path or fresh_work_path(spark, "scored_customers")
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def microsegments(spark: SparkSession, tables_dir: str, month=None) -> DataFrame:
    """Microsegments of the production-scored accounts of month M."""
    from churnscope.plans.scoring import scored_features

    scored = scored_features(Tables(spark, tables_dir), month)
    labels, wcss = microsegment_labels(scored)
    return scored.select("cliente_id").join(labels, "cliente_id", "left").select(
        "cliente_id",
        F.coalesce(F.col("microsegmento"), F.lit(-1)).cast("int").alias("microsegmento"),
        F.lit(wcss).cast("double").alias("wcss"),
    )


def microsegment_stats(spark: SparkSession, tables_dir: str, store_dir: str | None = None, month=None) -> DataFrame:
    scored = score_customers_of(ChurnModels(spark, tables_dir, store_dir), month)
    return scored.where(F.col("microsegmento") >= 0).groupBy("microsegmento").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("churn_score").alias("score_medio"),
        F.avg("ltv_estimado").alias("ltv_medio"),
        F.avg("engagement_score").alias("eng_medio"),
        F.avg("friccion_score").alias("fric_medio"),
        F.avg("delta_nps").alias("delta_nps_medio"),
        F.avg("churn").alias("churn_real"),
    )
