"""Learned jobs, checked by their laws, exact rules given the learned parts
and held-out accuracy. Models are fitted once per test session and reloaded
from the model store by every later job."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators.classification import auc_roc
from churnscope.plans import  models, time_to_churn, uplift
from churnscope.schema import QUADRANTS


def auc_of(df, score="score", label="y"):
    rows = df.select(F.lit("m").alias("model"), F.col(label).alias("y"), F.col(score).alias("score"))
    return auc_roc(rows).first()["auc_roc"]


@pytest.fixture(scope="module")
def data(medium_dir):
    return medium_dir


@pytest.fixture(scope="module")
def test_rows(spark, data):
    m = models.ChurnModels(spark, data)
    return m.test().select("cliente_id", F.col("churn").alias("y")).toPandas()


def test_boosted_and_forest_score_each_test_account_once(spark, data, test_rows):
    for job in (models.train_gbt, models.train_rf):
        scores = job(spark, data).toPandas()
        assert scores["cliente_id"].is_unique
        assert set(scores["cliente_id"]) == set(test_rows["cliente_id"])
        assert scores["score"].between(0, 1).all()
        joined = spark.createDataFrame(scores.merge(test_rows, on="cliente_id"))
        assert auc_of(joined) > 0.5


def test_blend_is_exact_given_its_inputs(spark, data):
    b = models.blend_scores(spark, data).toPandas()
    assert np.allclose(b["blend"], 0.45 * b["gb"] + 0.40 * b["rf"] + 0.15 * b["lr"], atol=1e-12)


def test_two_stage_rule_is_exact(spark, data):
    t = models.two_stage(spark, data).toPandas()
    risky = t["rf"] > 0.25
    want = np.where(risky, 0.4 * t["rf"] + 0.6 * t["gb2"], t["rf"]) if risky.sum() > 20 else t["rf"]
    assert np.allclose(t["score"], want, atol=1e-12)


def test_survival_risk_laws(spark, data):
    s = models.survival_risk(spark, data).toPandas().sort_values("pred")
    assert s["risk"].between(0, 1).all()
    assert (np.diff(s["risk"].to_numpy()) <= 1e-12).all()


def test_out_of_fold_scores_never_see_their_account(spark, data):
    oof = models.oof_scores(spark, data).toPandas()
    m = models.ChurnModels(spark, data)
    train = m.train().select("cliente_id", F.col("churn").alias("y")).toPandas()
    assert oof["cliente_id"].is_unique and set(oof["cliente_id"]) == set(train["cliente_id"])
    assert set(oof["fold"]) <= set(range(5))
    # The fold is a function of the key alone.
    again = models.oof_scores(spark, data).toPandas().set_index("cliente_id")["fold"]
    assert (oof.set_index("cliente_id")["fold"] == again.loc[oof["cliente_id"]].to_numpy()).all()
    pooled = spark.createDataFrame(oof.merge(train, on="cliente_id").rename(columns={"oof_score": "score"}))
    assert auc_of(pooled) > 0.5


def test_ensemble_report(spark, data):
    report = {r["model"]: r for r in models.train_churn_models(spark, data).collect()}
    assert set(report) == {"gb", "rf", "lr", "blend", "ensemble"}
    assert all(r["auc_roc"] > 0.5 for r in report.values())
    best = max(report[m]["auc_roc"] for m in ("gb", "rf", "lr"))
    assert report["blend"]["auc_roc"] >= best - 0.03
    m = models.ChurnModels(spark, data)
    scored = models.with_ensemble(m, m.test()).toPandas().sort_values("blend")
    assert (np.diff(scored["churn_score"].to_numpy()) >= 0).all()


def test_scored_customers_partition_and_reload(spark, data):
    first = models.score_customers(spark, data).toPandas().set_index("cliente_id")
    second = models.score_customers(spark, data).toPandas().set_index("cliente_id")
    assert np.allclose(first["churn_score"], second.loc[first.index, "churn_score"], atol=0)
    assert first["churn_score"].between(0, 1).all()
    assert set(first["cuadrante"]) <= set(QUADRANTS)
    assert first["decil_riesgo"].notna().all()
    assert ((first["churn_score"] < 0.40) == (first["microsegmento"] == -1)).all()


def test_microsegments_assign_nearest_centroid(spark, data):
    from churnscope.plans.scoring import scored_features
    from churnscope.sources.catalog import Tables

    labels = models.microsegments(spark, data).toPandas()
    scored = scored_features(Tables(spark, data)).select("cliente_id", *models.CLUSTER_COLUMNS).toPandas()
    merged = scored.merge(labels, on="cliente_id")
    risky = merged[merged["churn_score"] >= 0.40].copy()
    assert ((merged["churn_score"] < 0.40) == (merged["microsegmento"] == -1)).all()
    x = risky[models.CLUSTER_COLUMNS].fillna(0).to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    lab = risky["microsegmento"].to_numpy()
    centres = np.array([z[lab == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == lab).mean() > 0.99
    means = [risky.loc[risky["microsegmento"] == k, "churn_score"].mean() for k in range(4)]
    assert means == sorted(means)
    wcss = ((z - centres[lab]) ** 2).sum()
    assert labels["wcss"].iloc[0] == pytest.approx(wcss, rel=1e-6)


def test_uplift_is_the_difference_of_the_arm_models(spark, data):
    u = uplift.uplift_tlearner(spark, data).toPandas()
    assert np.allclose(u["uplift"], u["p_control"] - u["p_treat"], atol=0)
    assert u["p_treat"].between(0, 1).all() and u["p_control"].between(0, 1).all()
    gain = uplift.uplift_gain(spark, data).toPandas().set_index("pct")
    assert gain.loc[0, "cum_uplift"] == 0 and gain.loc[100, "cum_uplift"] == pytest.approx(gain.loc[100, "cum_random"])
    assert (gain["cum_uplift"] >= gain["cum_random"] - 1e-12).all()


def test_calibrated_scores_are_monotone(spark, data):
    c = models.calibrated_scores(spark, data).toPandas().sort_values("score")
    assert c["calibrated"].between(0, 1).all()
    assert (np.diff(c["calibrated"].to_numpy()) >= -1e-15).all()


def test_standardized_train_features(spark, data):
    st = models.standardize(spark, data).toPandas()
    split = models.stratified_split(spark, data).toPandas()
    train_ids = set(split.loc[split["split"] == "train", "cliente_id"])
    tr = st[st["cliente_id"].isin(train_ids)]
    for f, part in tr.groupby("feature"):
        z = part["z"].to_numpy()
        assert abs(z.mean()) < 1e-9
        assert z.std() == pytest.approx(1.0, abs=1e-9) or np.all(z == 0)


def test_uplift_list_classes_and_filter(spark, data):
    table = uplift.uplift_table(spark, data).toPandas()
    scores = uplift.uplift_tlearner(spark, data).toPandas().set_index("cliente_id")
    assert list(table.columns) == [
        "cliente_id", "segmento", "region", "uplift_score", "p_churn_control", "p_churn_tratado", "tipo_cliente", "ltv_estimado", "mrr",
    ]
    assert len(table) == len(scores) and np.allclose(table["uplift_score"], scores.loc[table["cliente_id"], "uplift"], atol=0)
    u = table["uplift_score"]
    assert (table["tipo_cliente"] == np.select([u > 0.05, u > 0], ["Persuadible", "Poco persuadible"], "No intervenir")).all()
    only = uplift.uplift_table(spark, data, tipo="Persuadible").toPandas()
    assert sorted(only["cliente_id"]) == sorted(table.loc[u > 0.05, "cliente_id"])


def test_microsegment_profile_has_the_means_of_its_accounts(spark, data):
    scored = models.score_customers_of(models.ChurnModels(spark, data)).toPandas()
    stats = models.microsegment_stats(spark, data).toPandas().set_index("microsegmento")
    for label, part in scored[scored["microsegmento"] >= 0].groupby("microsegmento"):
        row = stats.loc[label]
        assert row["n"] == len(part)
        for name, column in {"score_medio": "churn_score", "ltv_medio": "ltv_estimado", "churn_real": "churn"}.items():
            assert row[name] == pytest.approx(part[column].mean())
    assert len(stats) == scored.loc[scored["microsegmento"] >= 0, "microsegmento"].nunique()


def test_campaign_plan_stays_within_its_budget(spark, data):
    plan = uplift.campaign_plan(spark, data).toPandas()
    chosen = plan[plan["elegido"]]
    assert plan["cliente_id"].is_unique and len(chosen) and (chosen["valor"] > 0).all() and (chosen["coste"] > 0).all()
    assert chosen["coste"].sum() <= 0.05 * plan["coste"].sum() * (1 + 1e-12)
    generous = uplift.campaign_plan(spark, data, budget=1e12).toPandas()
    assert (generous["elegido"] == ((generous["valor"] > 0) & (generous["coste"] > 0))).all()


def test_persisted_models_rank_accounts_by_time_to_churn(spark, data):
    found = time_to_churn.censored_risk(spark, data).toPandas().sort_values("pred")
    assert found["cliente_id"].is_unique and found["risk"].between(0, 1).all() and (np.diff(found["risk"]) <= 0).all()
