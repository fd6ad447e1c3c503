"""Jobs with side effects or learned parts, checked by exact round trips,
idempotence, brute-force recomputation and closed-form optima."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.plans import feature_stats, ingest, models, overview, restatement, scoring
from churnscope.schema import FEATURES
from churnscope.sources.accounts import MissingColumnsError, MissingSourceError, clean_accounts, read_raw_accounts
from churnscope.sources.current_state import current_state, merge_months
from compare import assert_same_rows, duckdb_result


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_missing_source_names_the_path(spark):
    missing = "/tmp/no-such-folder-for-churnscope/accounts.parquet"
    with pytest.raises(MissingSourceError, match="no-such-folder-for-churnscope"):
        read_raw_accounts(spark, missing)


def test_missing_required_columns_are_reported(spark):
    path = os.path.join(fresh("cols"), "accounts.parquet")
    spark.createDataFrame([("a", 1)], "cliente_id string, churn long").write.parquet(path)
    with pytest.raises(MissingColumnsError) as err:
        read_raw_accounts(spark, path)
    assert "snapshot_month" in err.value.missing and "cliente_id" not in err.value.missing


def test_upsert_is_idempotent_and_order_free(spark, odd_dir):
    clean = clean_accounts(read_raw_accounts(spark, f"{odd_dir}/accounts.parquet"))
    months = sorted(r[0] for r in clean.select("snapshot_month").distinct().collect())
    one_by_one = fresh("state1")
    for m in months:
        merge_months(spark, clean, one_by_one, [m])
    again = merge_months(spark, clean, one_by_one, months)
    batch_dir = fresh("state2")
    batch = merge_months(spark, clean, batch_dir)
    a = current_state(spark, again).toPandas()
    b = current_state(spark, batch).toPandas()
    assert_same_rows(a, b)
    assert a["cliente_id"].is_unique
    want = duckdb_result(odd_dir, ingest.MERGE_MONTHLY_EXPORT_SQL)
    assert_same_rows(a, want)


def test_corrected_export_of_an_applied_month_replaces_its_rows(spark, small_dir):
    clean = clean_accounts(read_raw_accounts(spark, f"{small_dir}/accounts.parquet"))
    state_dir = fresh("corrected")
    first = merge_months(spark, clean, state_dir)
    assert merge_months(spark, clean, state_dir) == first
    last = clean.agg(F.max("snapshot_month")).first()[0]
    corrected = clean.where(F.col("snapshot_month") == F.lit(last)).withColumns(
        {"num_usuarios": F.lit(4321).cast("bigint"), "exported_at": F.col("exported_at") + F.expr("interval 90 days")}
    )
    table = current_state(spark, merge_months(spark, corrected, state_dir))
    assert table.count() == current_state(spark, first).count()
    assert {r[0] for r in table.where("is_active").select("num_usuarios").collect()} == {4321}
    assert table.where("not is_active and num_usuarios = 4321").count() == 0


@pytest.mark.parametrize("first_part", [0, 1])
def test_a_month_may_arrive_in_parts(spark, small_dir, first_part):
    clean = clean_accounts(read_raw_accounts(spark, f"{small_dir}/accounts.parquet"))
    part = F.pmod(F.xxhash64("cliente_id"), F.lit(2))
    state_dir = fresh("parts")
    merge_months(spark, clean.where(part == first_part), state_dir)
    found = merge_months(spark, clean.where(part != first_part), state_dir)
    assert merge_months(spark, clean, state_dir) == found
    assert_same_rows(current_state(spark, found).toPandas(), duckdb_result(small_dir, ingest.MERGE_MONTHLY_EXPORT_SQL))


def _with_accounts(spark, folder, accounts):
    """A data folder with other accounts and the other tables of ``folder``."""
    made = fresh("changed")
    for table in ("score_log", "model_registry", "campaign_assignments", "sales_regions"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{made}/{table}.parquet")
    accounts.write.parquet(f"{made}/accounts.parquet")
    return made


def test_a_table_without_accounts_gives_empty_results(spark, small_dir):
    empty = _with_accounts(spark, small_dir, spark.read.parquet(f"{small_dir}/accounts.parquet").limit(0))
    for job in (ingest.ingest_accounts, scoring.scored_accounts, feature_stats.build_feature_table, ingest.merge_monthly_export):
        assert job(spark, empty).count() == 0
    kpis = overview.kpi_summary(spark, empty).first()
    assert (kpis.total_clientes, kpis.mrr_total, kpis.tasa_churn) == (0, 0, 0)
    assert scoring.scored_accounts(spark, small_dir, "2031-01-01").count() == 0


def test_odd_regions_and_constant_columns(spark, small_dir):
    accounts = spark.read.parquet(f"{small_dir}/accounts.parquet")
    regions = ["", "007", "a/b=c", " Norte", None]
    text = F.element_at(F.array(*[F.lit(r) for r in regions]), (F.pmod(F.xxhash64("cliente_id"), F.lit(5)) + 1).cast("int"))
    folder = _with_accounts(spark, small_dir, accounts.withColumn("region", text).withColumn("churn", F.lit(0).cast("bigint")).withColumn("nps_actual", F.lit(4).cast("bigint")))
    found = scoring.scored_accounts(spark, folder)
    assert {r[0] for r in found.select("region").distinct().collect()} == set(regions)
    correlations = feature_stats.churn_correlation(spark, folder).collect()
    assert len(correlations) == 6 and all(r.correlacion is None for r in correlations)
    assert [r.variable for r in correlations] == sorted(r.variable for r in correlations)


def test_restatement_reports_only_corrected_months(spark, small_dir):
    once = spark.read.parquet(f"{small_dir}/accounts.parquet").dropDuplicates(["cliente_id", "snapshot_month"])
    first, second = sorted(r[0] for r in once.select("snapshot_month").distinct().collect())[:2]
    one = once.where((F.col("snapshot_month") == F.lit(second)) & (F.col("tenure_meses") > 0)).orderBy("cliente_id").limit(1)
    later = one.withColumns({"tenure_meses": F.col("tenure_meses") + 100, "exported_at": F.col("exported_at") + F.expr("interval 9 days")})
    folder = _with_accounts(spark, small_dir, once.union(later).union(later).union(one))
    written = os.path.join(fresh("features"), "out")
    rows = {(r.periodo, r.feature): r for r in restatement.restatement_run(spark, folder, written).collect()}
    assert len(rows) == 29 * once.select("snapshot_month").distinct().count()
    moved = rows[second, "tenure_meses"]
    assert moved.n_cambiados == 1 and (moved.media_vigente - moved.media_primera) * moved.n == pytest.approx(100)
    assert all(r.n_cambiados == 0 and r.media_primera == pytest.approx(r.media_vigente) for (m, _), r in rows.items() if m != second)
    assert [r[0] for r in spark.read.parquet(written).select("snapshot_month").distinct().collect()] == [second]


def test_header_names_that_collide(spark):
    found = {r.raw_name: (r.normalized, r.collides) for r in ingest.normalize_columns_of(spark, ["Plan Precio ($)", "plan_precio", "Churn"]).collect()}
    assert found == {"Plan Precio ($)": ("plan_precio", True), "plan_precio": ("plan_precio", True), "Churn": ("churn", False)}


STREAM_REFERENCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log),
c AS (SELECT date_trunc('month', scored_at)::DATE AS month,
        CASE WHEN score >= 0 AND score <= 1 THEN ((score >= 0.1)::INT + (score >= 0.2)::INT + (score >= 0.3)::INT
          + (score >= 0.4)::INT + (score >= 0.5)::INT + (score >= 0.6)::INT + (score >= 0.7)::INT
          + (score >= 0.8)::INT + (score >= 0.9)::INT) END AS bin
      FROM d WHERE score IS NOT NULL AND model_id IN (SELECT model_id FROM model_registry WHERE role = 'champion')),
t AS (SELECT month, count(*) AS n_rows FROM c GROUP BY month),
g AS (SELECT t.month, b.bin, t.n_rows, (SELECT count(*) FROM c WHERE c.month = t.month AND c.bin = b.bin) AS n_bin
      FROM t CROSS JOIN range(10) b(bin)),
s AS (SELECT *, CASE WHEN n_bin = 0 THEN 1e-4 ELSE n_bin / n_rows END AS share FROM g),
r AS (SELECT bin, share AS share_ref FROM s WHERE month = (SELECT min(month) FROM t))
SELECT s.month, s.bin::INTEGER AS bin, s.n_rows, s.n_bin, s.share, r.share_ref,
  sum((s.share - r.share_ref) * ln(s.share / r.share_ref)) OVER (PARTITION BY s.month) AS psi_month
FROM s JOIN r USING (bin) WHERE s.month > (SELECT min(month) FROM t)
"""


def test_stratified_split_counts_and_order_independence(spark, medium_dir):
    split = models.stratified_split(spark, medium_dir).toPandas()
    for cls, part in split.groupby("churn"):
        n_test = (part["split"] == "test").sum()
        assert abs(n_test - 0.25 * len(part)) <= 1
    tables = models.Tables(spark, medium_dir)
    rows = models.month_feature_rows(tables, models.training_month(tables))
    shuffled = models.with_split(rows.orderBy(F.rand(3)).repartition(5)).select("cliente_id", "split").toPandas()
    merged = split.merge(shuffled, on="cliente_id")
    assert (merged["split_x"] == merged["split_y"]).all()


def newton_logistic(X: np.ndarray, y: np.ndarray, C: float = 1.0, iters: int = 100) -> np.ndarray:
    """Minimise sum log-loss + |w|^2 / (2C), intercept unpenalised."""
    Xb = np.hstack([np.ones((X.shape[0], 1)), X])
    w = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1]) / C
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        grad = Xb.T @ (p - y) + pen @ w
        hess = Xb.T @ (Xb * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_logistic_regression_matches_the_unique_optimum(spark, medium_dir):
    scores = models.train_lr(spark, medium_dir).toPandas().set_index("cliente_id")["score"]
    tables = models.Tables(spark, medium_dir)
    rows = models.training_rows(tables).toPandas()
    train = rows[rows["split"] == "train"]
    test = rows[rows["split"] == "test"].set_index("cliente_id")
    X = train[FEATURES].astype(float).to_numpy()
    mean, std = X.mean(axis=0), X.std(axis=0)
    safe = np.where(std > 0, std, 1.0)
    z = np.where(std > 0, (X - mean) / safe, 0.0)
    w = newton_logistic(z, train["churn"].to_numpy().astype(float))
    zt = np.where(std > 0, (test[FEATURES].astype(float).to_numpy() - mean) / safe, 0.0)
    want = 1 / (1 + np.exp(-(w[0] + zt @ w[1:])))
    got = scores.loc[test.index].to_numpy()
    assert np.allclose(got, want, rtol=1e-3, atol=1e-9)
