"""Operators on small hand-built tables with known answers, and against
brute-force versions on random data with ties and odd values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.functions import features as fx
from churnscope.functions.parsing import normalize_header, parse_price
from churnscope.operators import classification as clf
from churnscope.operators.distribution import histogram
from churnscope.operators.quantiles import exact_quantiles, quantile_cut
from churnscope.operators.running import row_positions, running_totals
from churnscope.plans.overview import AccountFilter, filtered, kpis


def rows_of(df):
    return [r.asDict() for r in df.collect()]


# ---- classification -----------------------------------------------------------


def test_average_precision_and_auc_textbook_example(spark):
    df = spark.createDataFrame(
        [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)], "model string, y int, score double"
    )
    assert clf.average_precision(df).first()["auc_pr"] == pytest.approx(0.8333333, abs=1e-6)
    assert clf.auc_roc(df).first()["auc_roc"] == pytest.approx(0.75)


def brute_auc(ys, ss):
    pos = [s for y, s in zip(ys, ss) if y == 1]
    neg = [s for y, s in zip(ys, ss) if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def brute_ap(ys, ss):
    pairs = sorted(zip(ss, ys), reverse=True)
    P = sum(ys)
    ap, tp, fp, seen = 0.0, 0, 0, set()
    for t in sorted(set(ss), reverse=True):
        new_tp = sum(1 for s, y in pairs if s == t and y == 1)
        new_fp = sum(1 for s, y in pairs if s == t and y == 0)
        tp += new_tp
        fp += new_fp
        ap += (new_tp / P) * (tp / (tp + fp))
        seen.add(t)
    return ap


def test_auc_ap_match_brute_force_with_heavy_ties(spark):
    rnd = random.Random(7)
    data = []
    for model in ("a", "b"):
        for i in range(400):
            s = round(rnd.random(), 1 if model == "a" else 3)
            data.append((model, f"c{i}", 1 if rnd.random() < s else 0, s))
    df = spark.createDataFrame(data, "model string, cliente_id string, y int, score double")
    auc = {r["model"]: r["auc_roc"] for r in clf.auc_roc(df).collect()}
    ap = {r["model"]: r["auc_pr"] for r in clf.average_precision(df).collect()}
    neg = {r["model"]: r["auc_roc"] for r in clf.auc_roc(df.withColumn("score", -F.col("score"))).collect()}
    for m in ("a", "b"):
        ys = [d[2] for d in data if d[0] == m]
        ss = [d[3] for d in data if d[0] == m]
        assert auc[m] == pytest.approx(brute_auc(ys, ss), abs=1e-12)
        assert ap[m] == pytest.approx(brute_ap(ys, ss), abs=1e-12)
        assert neg[m] == pytest.approx(1 - auc[m], abs=1e-12)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.5)], "model string, y int, score double")
    assert clf.auc_roc(df).first()["auc_roc"] is None


def test_threshold_sweep_laws(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame(
        [("m", 1 if rnd.random() < 0.3 else 0, round(rnd.random(), 2)) for _ in range(300)],
        "model string, y int, score double",
    )
    sweep = sorted(rows_of(clf.threshold_sweep(df)), key=lambda r: r["umbral"])
    assert len(sweep) == 21
    assert [r["umbral"] for r in sweep][:3] == [0.0, 0.05, 0.1]
    predicted = [r["tp"] + r["fp"] for r in sweep]
    assert predicted == sorted(predicted, reverse=True)
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == 300 for r in sweep)


def test_lift_at_full_depth_is_base_over_base(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame(
        [("m", f"c{i:03d}", 1 if rnd.random() < 0.2 else 0, round(rnd.random(), 1)) for i in range(97)],
        "model string, cliente_id string, y int, score double",
    )
    lift = {r["d"]: r for r in clf.cumulative_lift(df).collect()}
    base = df.agg(F.avg("y")).first()[0]
    assert lift[10]["lift"] == pytest.approx(base / (base + 1e-9))
    assert lift[1]["top_n"] == 9


# ---- running totals and quantiles ------------------------------------------------


def test_running_totals_match_cumsum_with_hot_value(spark):
    rnd = random.Random(11)
    data = []
    for k in ("x", "y", "z"):
        for i in range(500):
            v = 0.5 if rnd.random() < 0.33 else rnd.random()  # a third of the rows share one value
            data.append((k, v, i, rnd.randint(0, 5)))
    df = spark.createDataFrame(data, "k string, v double, i int, m long")
    got = running_totals(df, ["k"], ["v", "i"], ["m"], buckets=7)
    got_rows = {(r["k"], r["i"]): r["cum_m"] for r in got.collect()}
    for k in ("x", "y", "z"):
        part = sorted([d for d in data if d[0] == k], key=lambda d: (d[1], d[2]))
        acc = 0
        for d in part:
            acc += d[3]
            assert got_rows[(k, d[2])] == acc


def test_row_positions_descending(spark):
    df = spark.createDataFrame([(1, 0.2), (2, 0.9), (3, 0.5), (4, 0.9)], "id int, s double")
    pos = {r["id"]: r["pos"] for r in row_positions(df.withColumn("g", F.lit(1)), ["g"], ["s", "id"], descending=[True, False]).collect()}
    assert pos == {2: 1, 4: 2, 3: 3, 1: 4}


def test_exact_quantiles_match_numpy_linear(spark):
    rnd = random.Random(2)
    vals = [rnd.choice([0.0, 1.0, 2.5]) if rnd.random() < 0.5 else rnd.gauss(0, 3) for _ in range(301)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    probs = [0, 0.1, 0.25, 0.5, 0.75, 0.9, 1]
    want = np.quantile(np.array(vals), probs)
    got = {r["i"]: r["quantile"] for r in exact_quantiles(df, ["x"], probs).collect()}
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w, abs=1e-12)


def test_keyed_quantiles_match_numpy_linear(spark):
    rnd = random.Random(8)
    rows = [(g, rnd.choice([1.0, 2.0, 2.0, rnd.random()])) for g in ("a", "b", "c") for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [i / 10 for i in range(11)]
    got = {(r["g"], r["i"]): r["quantile"] for r in exact_quantiles(df, ["x"], probs, ["g"]).collect()}
    for g in ("a", "b", "c"):
        want = np.quantile([x for k, x in rows if k == g], probs)
        assert [got[g, i] for i in range(11)] == pytest.approx(want.tolist(), abs=1e-12)


def test_quantile_cut_drops_duplicate_edges_and_renumbers(spark):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 0, 0, 0, 0, 1, 2, 3, 4])] + [(99, None)], "i int, x double")
    out = {r["i"]: (r["b"], r["k"]) for r in quantile_cut(df, "x", 5, out_col="b", with_n_bins="k").collect()}
    # edges 0, 0, 0, 0.8, 2.4, 4 -> distinct 0, 0.8, 2.4, 4: three bins
    assert out[0] == (1, 3) and out[4] == (1, 3)
    assert out[5] == (2, 3) and out[6] == (2, 3)
    assert out[7] == (3, 3) and out[8] == (3, 3)
    assert out[99][0] is None


def test_quantile_cut_laws_on_random_data(spark):
    rnd = random.Random(9)
    vals = [round(rnd.random() * 10, 1) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(vals)), "i int, x double")
    out = sorted((r["x"], r["b"]) for r in quantile_cut(df, "x", 10, out_col="b").collect())
    by_value = {}
    for x, b in out:
        by_value.setdefault(x, set()).add(b)
    assert all(len(s) == 1 for s in by_value.values())
    bins = [b for _, b in out]
    assert bins == sorted(bins) and min(bins) == 1 and max(bins) == 10


# ---- survival --------------------------------------------------------------------


# ---- drift -----------------------------------------------------------------------


def brute_ks(a, b):
    values = sorted(set(a) | set(b))
    fa = lambda v: sum(1 for x in a if x <= v) / len(a)
    fb = lambda v: sum(1 for x in b if x <= v) / len(b)
    return max(abs(fa(v) - fb(v)) for v in values)


# ---- distributions ----------------------------------------------------------------


def test_histogram_edges_and_zero_width(spark):
    df = spark.createDataFrame([(0.0, "a"), (1.0, "a"), (0.5, "b"), (None, "b")], "x double, g string")
    h = {(r["grupo"], r["bin"]): r["n"] for r in histogram(df, "x", 4, group="g").collect()}
    assert h[("a", 0)] == 1 and h[("a", 3)] == 1 and h[("b", 2)] == 1
    assert sum(h.values()) == 3 and len(h) == 8
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    hs = rows_of(histogram(same, "x", 3))
    assert {r["bin"]: r["n"] for r in hs}[0] == 2 and all(r["densidad"] is None for r in hs)


# ---- row rules -------------------------------------------------------------------


def test_nps_category_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-2, -1, 0, 6, 7, 8, 9, 10, 11]], "nps_actual long")
    got = [r[0] for r in df.select(fx.nps_categoria()).collect()]
    assert got == [None, None, "Detractor", "Detractor", "Pasivo", "Pasivo", "Promotor", "Promotor", None]


def test_contract_window_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-31, -30, -1, 0, 60, 61]], "dias_renovacion long")
    got = df.select(fx.en_periodo_renovacion().alias("r"), fx.contrato_vencido().alias("v")).collect()
    assert [r["r"] for r in got] == [0, 1, 1, 1, 1, 0]
    assert [r["v"] for r in got] == [1, 1, 1, 0, 0, 0]


def test_price_parsing_of_dirty_text(spark):
    texts = ["x", "", " 3 ", None, "49,90", "$49.00", " 49.90 ", "n/d", "-5.5", "+2", "7."]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_price(F.col("p"))).collect()]
    assert got == [0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 49.9, 0.0, -5.5, 2.0, 0.0]


def test_segment_flags_are_exact(spark):
    df = spark.createDataFrame([(s,) for s in ["SMB", "smb", " SMB", None, "Partner", "Enterprise"]], "segmento string")
    flags = [tuple(r) for r in df.select(*fx.segment_flags()).collect()]
    assert flags == [(0, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0)]


def test_ticket_sentinel_gives_null_ratio(spark):
    df = spark.createDataFrame([(-1, 0)], "tickets_soporte long, tickets_resueltos long")
    assert df.select(fx.tasa_resolucion()).first()[0] is None


def test_header_normalisation():
    assert normalize_header(" Plan Precio ($) ") == "plan_precio"
    assert normalize_header("Logins  30d") == "logins_30d"
    assert normalize_header("% Uso") == "_uso"
    for raw in [" Plan Precio ($) ", "Logins  30d", "% Uso", "tenure_meses"]:
        once = normalize_header(raw)
        assert normalize_header(once) == once


def test_rfm_class_first_rule_wins(spark):
    df = spark.createDataFrame([(5, 5, 5), (4, 4, 1), (4, 1, 1), (1, 1, 5), (3, 5, 1), (2, 2, 1), (2, 3, 1)], "r int, f int, m int")
    got = [r[0] for r in df.select(fx.rfm_class(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == ["VIP", "Fiel activo", "Reciente", "Ballena", "En riesgo", "Dormido", "Perdido"]


# ---- overview on empty and filtered input ------------------------------------------


SCORED_SCHEMA = "cliente_id string, segmento string, region string, churn long, mrr double, churn_score double, cuadrante string, ltv_estimado double"


def test_kpis_on_empty_selection(spark):
    empty = spark.createDataFrame([], SCORED_SCHEMA)
    row = kpis(empty).first()
    assert row["total_clientes"] == 0 and row["churners"] == 0 and row["tasa_churn"] == 0.0
    assert row["mrr_total"] == 0.0 and row["pct_mrr_riesgo"] is None


def test_filter_lists(spark):
    rows = [
        ("a", "SMB", "Norte", 1, 10.0, 0.5, "Máxima Prioridad", 100.0),
        ("b", None, None, 0, 5.0, 0.1, "Monitoreo Pasivo", 10.0),
    ]
    df = spark.createDataFrame(rows, SCORED_SCHEMA)
    assert filtered(df, AccountFilter(segments=[])).count() == 2
    assert filtered(df, AccountFilter(quadrants=[])).count() == 0
    assert filtered(df, AccountFilter(segments=["SMB"])).count() == 1
    assert filtered(df, AccountFilter(regions=["norte"])).count() == 0


def test_absent_model_feature_enters_as_zero(spark):
    from churnscope.plans.models import model_matrix_columns
    from churnscope.schema import FEATURES

    present = [f for f in FEATURES if f != "api_calls_30d"]
    df = spark.createDataFrame([tuple([None] + [1.0] * (len(present) - 1))], ", ".join(f"{f} double" for f in present))
    row = model_matrix_columns(df).first()
    assert row["api_calls_30d"] == 0 and row[present[0]] == 0.0


def test_bootstrap_agrees_with_resampled_accounts(spark):
    from churnscope.operators.bootstrap import auc_difference, paired_auc_bootstrap, ranking_gaps

    rng = np.random.default_rng(12)
    n, replicates = 400, 1000
    y = (rng.random(n) < 0.25).astype(int)
    champ = np.round(np.clip(0.25 * y + rng.random(n) * 0.75, 0, 1), 2)
    chall = np.round(np.clip(0.18 * y + rng.random(n) * 0.8, 0, 1), 1)
    rows = [(f"c{i:04d}", int(y[i]), float(champ[i]), float(chall[i])) for i in range(n)]
    pairs = spark.createDataFrame(rows, "cliente_id string, y int, s_champ double, s_chall double")

    def auc(picked, score):
        pos, neg = score[picked][y[picked] == 1][:, None], score[picked][y[picked] == 0][None, :]
        return ((pos > neg) + 0.5 * (pos == neg)).mean()

    everyone = np.arange(n)
    exact = auc(everyone, champ) - auc(everyone, chall)
    resampled = np.array([auc(p, champ) - auc(p, chall) for p in rng.integers(0, n, (replicates, n))])
    low, high = np.percentile(resampled, [2.5, 97.5])

    gaps = ranking_gaps(pairs)
    summary = auc_difference(gaps).first()
    assert summary["n"] == n and summary["auc_diff"] == pytest.approx(exact, abs=1e-12)
    found = {r["b"]: r["diff"] for r in paired_auc_bootstrap(gaps, replicates).collect()}
    diffs = np.array(list(found.values()))
    assert len(diffs) == replicates
    assert abs(diffs.mean() - exact) <= 3 * diffs.std() / math.sqrt(replicates)
    assert np.abs(np.percentile(diffs, [2.5, 97.5]) - [low, high]).max() <= 0.2 * (high - low)
    p_found, p_resampled = (2 * min((d > 0).mean(), (d < 0).mean()) for d in (diffs, resampled))
    assert abs(p_found - p_resampled) <= 0.03

    again = {r["b"]: r["diff"] for r in paired_auc_bootstrap(ranking_gaps(pairs.repartition(3)), replicates).collect()}
    assert again == pytest.approx(found, abs=1e-12)


def test_bootstrap_of_one_class_has_no_replicates(spark):
    from churnscope.operators.bootstrap import auc_difference, paired_auc_bootstrap, ranking_gaps

    pairs = spark.createDataFrame([("a", 0, 0.1, 0.2), ("b", 0, 0.3, 0.2)], "cliente_id string, y int, s_champ double, s_chall double")
    gaps = ranking_gaps(pairs)
    assert auc_difference(gaps).first()["auc_diff"] is None
    assert paired_auc_bootstrap(gaps, 20).count() == 0


def test_bootstrap_histogram_counts_every_difference(spark):
    from churnscope.plans.monitoring import bootstrap_histogram_of

    diffs = spark.createDataFrame([(i, d) for i, d in enumerate([0.0, 0.1, 0.5, 1.0, 1.0])], "b int, diff double")
    cells = {r["bin"]: r for r in bootstrap_histogram_of(diffs, 2).collect()}
    assert [(cells[b]["desde"], cells[b]["hasta"], cells[b]["n"]) for b in (0, 1)] == [(0.0, 0.5, 2), (0.5, 1.0, 3)]
    assert cells[0]["pct_acumulado"] == pytest.approx(0.4) and cells[1]["pct_acumulado"] == 1.0
    equal = {r["bin"]: r["n"] for r in bootstrap_histogram_of(diffs.where("diff = 1.0"), 3).collect()}
    assert equal == {0: 2, 1: 0, 2: 0}
    assert bootstrap_histogram_of(diffs.where("diff > 2"), 3).count() == 0


def test_month_to_month_pairs_arrivals_and_departures(spark):
    from churnscope.plans.movements import month_to_month

    rows = spark.createDataFrame(
        [("a", "2026-01-01", 1), ("a", "2026-03-01", 2), ("b", "2026-03-01", 3), ("b", "2026-04-01", None)],
        "cliente_id string, m string, x int",
    ).selectExpr("cliente_id", "cast(m as date) as snapshot_month", "x")
    found = {
        (str(r["periodo"]), r["cliente_id"]): (r["antes"] and r["antes"]["x"], r["ahora"] and ("row", r["ahora"]["x"]))
        for r in month_to_month(rows, ["x"]).collect()
    }
    assert found == {
        ("2026-03-01", "a"): (1, ("row", 2)),
        ("2026-03-01", "b"): (None, ("row", 3)),
        ("2026-04-01", "a"): (2, None),
        ("2026-04-01", "b"): (3, ("row", None)),
    }
