"""Reports on small inputs with known answers, and against brute force."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnscope.plans import feature_stats, regions, uplift
from churnscope.streaming.risk_alerts import stream_risk_alerts
from compare import assert_same_rows, duckdb_result


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def survival_rows(n: int = 300):
    """Made-up accounts in three groups, with tied times and censoring."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 2))
    t = np.ceil(20 * rng.exponential(size=n) * np.exp(-0.7 * x[:, 0]))
    return t, (rng.random(n) < 0.6).astype(int), x, rng.choice(["a", "b", "c"], n)


def test_stored_regions_match_listed_names(spark):
    listed = spark.createDataFrame([(2, "norte"), (1, "Norte"), (3, "Península Sur")], "region_id long, region_name string")
    rows = spark.createDataFrame([(" NORTE ",), ("Norte",), ("Peninsula Sur",), ("península sur\t",), ("",), (None,)], "region string")
    found = {r["region"]: r["region_name"] for r in regions.with_region_name(rows, listed).collect()}
    assert found == {" NORTE ": "Norte", "Norte": "Norte", "Peninsula Sur": None, "península sur\t": "Península Sur", "": None, None: None}


def test_feature_scatter_keeps_every_account(spark, small_dir):
    cells = feature_stats.feature_scatter(spark, small_dir)
    features = feature_stats.month_features(spark, small_dir)
    for x, y in feature_stats.FEATURE_SCATTER_PAIRS:
        kept = features.where(F.col(x).isNotNull() & F.col(y).isNotNull()).count()
        assert cells.where(F.col("eje_x") == x).agg(F.sum("n")).first()[0] == kept


def test_uplift_tables_on_known_values(spark):
    scores = spark.createDataFrame([("a", -0.5), ("b", 0.0), ("c", 0.01), ("d", 0.06), ("e", 0.75)], "cliente_id string, uplift double")
    assert uplift.uplift_kpis_of(scores).first().asDict() == {"n": 5, "uplift_medio": pytest.approx(0.064), "n_persuadibles": 2, "n_no_intervenir": 2}
    cells = uplift.uplift_histogram_of(scores).toPandas()
    assert len(cells) == 50 and cells["n"].sum() == 5
    filled = {(r.grupo, r.bin): r.n for r in cells[cells["n"] > 0].itertuples()}
    helped, others = "Positivo (intervención ayuda)", "Nulo/negativo"
    assert filled == {(others, 0): 1, (others, 10): 1, (helped, 10): 1, (helped, 11): 1, (helped, 24): 1}
    assert uplift.uplift_histogram_of(scores.where("false")).count() == 0


RISK_ALERTS_SQL = """WITH d AS (
  SELECT DISTINCT score_id, cliente_id, workspace, scored_at, score FROM score_log
  WHERE score IS NOT NULL AND NOT isnan(score) AND model_id IN (SELECT model_id FROM model_registry WHERE role = 'champion')),
p AS (SELECT *, lag(score) OVER (PARTITION BY cliente_id, workspace ORDER BY scored_at, score_id) AS score_previo FROM d)
SELECT * FROM p WHERE score >= 0.4 AND (score_previo IS NULL OR score_previo < 0.4)"""


def test_risk_alerts_do_not_depend_on_arrival(spark, small_dir):
    want = duckdb_result(small_dir, RISK_ALERTS_SQL)
    assert_same_rows(stream_risk_alerts(spark, small_dir, fresh("alerts")).toPandas(), want)
    # The same log in two deliveries: every third message, then all of them.
    folder, work = fresh("parts"), fresh("parts-work")
    log = spark.read.parquet(f"{small_dir}/score_log.parquet")
    spark.read.parquet(f"{small_dir}/model_registry.parquet").write.parquet(f"{folder}/model_registry.parquet")
    log.where("score_id % 3 = 0").write.parquet(f"{folder}/score_log.parquet")
    assert len(stream_risk_alerts(spark, folder, work).toPandas()) != len(want)
    log.write.mode("append").parquet(f"{folder}/score_log.parquet")
    assert_same_rows(stream_risk_alerts(spark, folder, work).toPandas(), want)
    assert_same_rows(stream_risk_alerts(spark, folder, work).toPandas(), want)
