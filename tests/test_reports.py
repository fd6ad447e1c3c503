"""Monitoring statistics against brute force, and report jobs whose side
tables must equal the single queries."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest

from churnscope.plans import evaluation, feature_stats, monitoring, overview, survival
from churnscope.schema import FEATURES
from churnscope.sources.accounts import month_bounds
from churnscope.sources.catalog import Tables
from compare import assert_same_rows


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def ks_brute(a: np.ndarray, b: np.ndarray) -> float:
    values = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), values, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), values, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def test_ks_drift_matches_brute_force(spark, odd_dir):
    lo, hi = month_bounds(Tables(spark, odd_dir).raw_accounts())
    got = monitoring.ks_drift(spark, odd_dir).toPandas().set_index("feature")
    ref = feature_stats.month_features(spark, odd_dir, lo).toPandas()
    cur = feature_stats.month_features(spark, odd_dir, hi).toPandas()
    assert got.sort_values("rank")["ks_stat"].iloc[0] == got["ks_stat"].max()
    for f in FEATURES:
        a = ref[f].astype(float).fillna(0.0).to_numpy()
        b = cur[f].astype(float).fillna(0.0).to_numpy()
        assert got.loc[f, "ks_stat"] == pytest.approx(ks_brute(a, b), abs=1e-12)
        en = len(a) * len(b) / (len(a) + len(b))
        x = math.sqrt(en) * got.loc[f, "ks_stat"]
        q = 1.0 if x < 0.1 else min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 101))))
        assert got.loc[f, "ks_p"] == pytest.approx(q, abs=1e-12)
        assert bool(got.loc[f, "drifted"]) == (got.loc[f, "ks_p"] < 0.05)
    assert sorted(got["rank"]) == list(range(1, 30))


def test_champion_challenger_agrees_with_exact_difference(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    pairs = monitoring.paired_rows(tables, None).toPandas()
    cc = monitoring.champion_challenger(spark, medium_dir).first()
    assert cc["n"] == len(pairs)

    def auc(y, s):
        order = np.argsort(s, kind="mergesort")
        s, y = s[order], y[order]
        pos = y.sum()
        neg = len(y) - pos
        ranks = np.empty(len(s))
        i = 0
        while i < len(s):
            j = i
            while j + 1 < len(s) and s[j + 1] == s[i]:
                j += 1
            ranks[i : j + 1] = (i + j) / 2 + 1
            i = j + 1
        return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)

    y = pairs["y"].to_numpy()
    exact = auc(y, pairs["s_champ"].to_numpy()) - auc(y, pairs["s_chall"].to_numpy())
    assert cc["auc_diff"] == pytest.approx(exact, abs=1e-12)
    assert cc["ci_low"] <= cc["mean_diff"] <= cc["ci_high"]
    width = cc["ci_high"] - cc["ci_low"]
    assert abs(cc["mean_diff"] - exact) < 3 * (width / 3.92) / math.sqrt(1000)
    assert 0.0 <= cc["p_value"] <= 1.0
    assert cc["significant"] == (cc["p_value"] < 0.05)


def test_alerts_follow_their_inputs(spark, medium_dir):
    table = monitoring.alerts(spark, medium_dir, replicates=200).toPandas()
    psi = monitoring.psi_by_period(spark, medium_dir).toPandas()
    assert (table["tipo"] == "PSI").sum() == len(psi)
    drift = table[table["tipo"] == "Feature Drift"].iloc[0]
    n = int(drift["valor"])
    assert (drift["estado"] == "Drift detectado") == (n > 0)
    if n:
        assert drift["accion"].startswith("Revisar: ") and drift["accion"].endswith("...") == (n > 3)
    cc = table[table["tipo"] == "Champion-Challenger"].iloc[0]
    assert cc["metrica"] == "ensemble_v3 vs forest_v4"


def read(spark, path):
    return spark.read.parquet(path).toPandas()


def test_dashboard_refresh_with_empty_selection(spark, medium_dir):
    out = fresh("dash")
    kpi = overview.dashboard_refresh(spark, medium_dir, out, flt=overview.AccountFilter(quadrants=[])).first()
    assert kpi["total_clientes"] == 0 and kpi["tasa_churn"] == 0.0
    for side in ("quadrant_counts", "churn_by_segment", "top20_priority"):
        assert spark.read.parquet(f"{out}/{side}").count() == 0


def test_model_evaluation_report_side_tables(spark, medium_dir):
    out = fresh("eval")
    main = evaluation.model_evaluation_report(spark, medium_dir, out).toPandas()
    want = evaluation.model_comparison(spark, medium_dir).toPandas().drop(columns=["rank"])
    assert_same_rows(main, want)
    assert_same_rows(read(spark, f"{out}/threshold_metrics"), evaluation.threshold_metrics(spark, medium_dir).toPandas())
    assert_same_rows(read(spark, f"{out}/calibration"), evaluation.calibration(spark, medium_dir).toPandas())


def test_survival_uplift_report_side_tables(spark, medium_dir):
    out = fresh("surv")
    main = survival.survival_uplift_report(spark, medium_dir, out).toPandas()
    assert_same_rows(main, survival.km_horizons(spark, medium_dir).toPandas())
    assert_same_rows(read(spark, f"{out}/km_global"), survival.km_global(spark, medium_dir).toPandas())
    assert_same_rows(read(spark, f"{out}/campaign_effect"), survival.campaign_effect(spark, medium_dir).toPandas())
    assert os.path.isdir(f"{out}/km_by_group/cuadrante")


def test_approximate_deciles_stay_within_one_of_exact(spark, medium_dir):
    from churnscope.plans import scoring

    exact = scoring.risk_deciles(spark, medium_dir).toPandas().set_index("cliente_id")["decil_riesgo"]
    approx = scoring.approx_risk_deciles(spark, medium_dir).toPandas().set_index("cliente_id")
    assert (approx["decil_riesgo"] - exact.loc[approx.index]).abs().max() <= 1
    ordered = approx.sort_values("churn_score")
    assert (np.diff(ordered["decil_riesgo"].to_numpy()) >= 0).all()


def test_distribution_tables_laws(spark, medium_dir):
    dens = feature_stats.feature_density(spark, medium_dir).toPandas()
    for _, part in dens.groupby("sample"):
        width = (part["hi"].iloc[0] - part["lo"].iloc[0]) / 25
        assert len(part) == 25 and (part["densidad"] * width).sum() == pytest.approx(1.0)
    grid = feature_stats.scatter_grid(spark, medium_dir).toPandas()
    kpi = overview.kpi_summary(spark, medium_dir, flt=overview.AccountFilter(score_lo=-1e9, score_hi=1e9, ltv_min=-1e18)).first()
    assert grid["n"].sum() == kpi["total_clientes"]
    hist = feature_stats.score_histogram(spark, medium_dir).toPandas()
    assert (hist.groupby("grupo").size() == 30).all()


def test_score_freshness_on_hand_built_rows(spark):
    import datetime as dt

    ts = dt.datetime
    # Made-up accounts and scoring-log rows for this test.
    accounts = spark.createDataFrame(
        [
            ("A", dt.date(2026, 1, 1)),  # scored in January
            ("A", dt.date(2026, 2, 1)),  # not scored in February: January's score carries over
            ("B", dt.date(2026, 1, 1)),  # only a null score and a challenger score: never scored
            ("C", dt.date(2026, 3, 1)),  # only scored after March ends
            ("D", dt.date(2026, 3, 1)),  # scored at the last instant of March, twice (a copy)
        ],
        "cliente_id string, month date",
    )
    log = spark.createDataFrame(
        [
            (1, "A", 1, ts(2026, 1, 10, 12), 0.4),
            (2, "A", 1, ts(2026, 1, 20, 0), 0.5),
            (3, "B", 1, ts(2026, 1, 5), None),
            (4, "B", 2, ts(2026, 1, 6), 0.7),
            (5, "C", 1, ts(2026, 4, 1), 0.2),
            (6, "D", 1, ts(2026, 3, 31, 23, 59, 59, 500000), 0.9),
            (6, "D", 1, ts(2026, 3, 31, 23, 59, 59, 500000), 0.9),
        ],
        "score_id long, cliente_id string, model_id long, scored_at timestamp_ntz, score double",
    )
    got = {
        (r["cliente_id"], r["month"]): (r["last_scored_at"], r["age_days"], r["stale"])
        for r in monitoring.score_freshness_of(accounts, log, [1]).collect()
    }
    assert len(got) == 5
    assert got[("A", dt.date(2026, 1, 1))] == (ts(2026, 1, 20), 12.0, False)
    assert got[("A", dt.date(2026, 2, 1))] == (ts(2026, 1, 20), 40.0, True)
    assert got[("B", dt.date(2026, 1, 1))] == (None, None, True)
    assert got[("C", dt.date(2026, 3, 1))] == (None, None, True)
    last, age, stale = got[("D", dt.date(2026, 3, 1))]
    assert last == ts(2026, 3, 31, 23, 59, 59, 500000) and math.isclose(age, 0.5 / 86400) and not stale
