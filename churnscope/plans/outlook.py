"""Looking ahead: how early scores warn of churn, and how much recurring revenue
will still be there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.classification import auc_roc
from churnscope.operators.running import running_totals
from churnscope.plans.features import CLEAN_ROWS_SQL
from churnscope.plans.survival import ALL_SEGMENTS, HORIZONS
from churnscope.schema import RISK_THRESHOLD
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.accounts import clean_accounts
from churnscope.sources.catalog import Tables
from churnscope.sources.scores import latest_scores_by_month, models_by_role
from churnscope.sources.sinks import read_back

#: A monthly row tells how an account was in the days before its time.
DAYS_PER_ROW = 30


def early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many months ahead production scores warn of churn: quality of each
    month's scores against churn in that month and in every later one."""
    checkpoint_root(spark)
    tables = Tables(spark, tables_dir)
    clean = clean_accounts(tables.raw_accounts()).select("cliente_id", "snapshot_month", F.col("churn").alias("y"))
    roles = models_by_role(tables.registry(), ["champion", "challenger"])
    names = spark.createDataFrame([(i, role) for i, (role, _) in roles.items()], "model_id bigint, model string")
    scores = latest_scores_by_month(tables.score_log(), list(roles)).join(F.broadcast(names), "model_id")
    scored = scores.join(clean.select("cliente_id", F.col("snapshot_month").alias("month")), ["cliente_id", "month"])
    later = scored.join(clean, "cliente_id").where(F.col("snapshot_month") >= F.col("month"))
    rows = later.select("model", F.col("month").alias("periodo_score"), F.col("snapshot_month").alias("periodo_churn"), "y", "score").checkpoint()
    keys = ["model", "periodo_score", "periodo_churn"]
    warned = F.col("score") >= RISK_THRESHOLD
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("churners"), F.count_if(warned).alias("_warned"), F.sum(F.when(warned, F.col("y")).otherwise(0)).alias("_right")
    )
    return counts.join(auc_roc(rows, keys), keys).select(
        *keys[:3],
        F.months_between("periodo_churn", "periodo_score").cast("int").alias("adelanto"),
        "n",
        "churners",
        "auc_roc",
        F.try_divide("_right", "churners").alias("avisados"),
        F.try_divide("_right", "_warned").alias("precision"),
    )


def _hazards(clean: DataFrame, months: DataFrame) -> DataFrame:
    """(m, s, stay): for each month m and time s at which accounts churned, the
    share of the accounts covering s that stayed, by what was known in m. Rows are
    counted per time before they are dealt to months."""
    per_time = clean.groupBy("snapshot_month", "t").agg(F.count(F.lit(1)).alias("n"), F.sum("churn").alias("d"))
    known = per_time.join(F.broadcast(months), F.col("snapshot_month") <= F.col("m")).groupBy("m", "t").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    ended = known.where("d > 0").select("m", F.col("t").alias("s"), "d", (F.col("t") + DAYS_PER_ROW).alias("until")).checkpoint()
    points = known.select("m", "t", "n").union(ended.select("m", "until", F.lit(0))).groupBy("m", "t").agg(F.sum("n").alias("n"))
    from_on = running_totals(points, ["m"], ["t"], ["n"], descending=True).select("m", "t", "cum_n").checkpoint()
    begun = from_on.select("m", F.col("t").alias("s"), F.col("cum_n").alias("begun"))
    gone = from_on.select("m", F.col("t").alias("until"), F.col("cum_n").alias("gone"))
    at_risk = ended.join(begun, ["m", "s"]).join(gone, ["m", "until"])
    return at_risk.select("m", "s", (1 - F.col("d") / (F.col("begun") - F.col("gone"))).alias("stay"))


def revenue_forecast(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """How much of each month's recurring revenue is expected to be there 30 to 365
    days later, per segment and in all, and how much was.

    An account stays with the product of the shares that stayed at every churn time
    it has ahead. The product is a difference of running sums of logarithms, looked
    up once per distinct time, not per account.
    """
    checkpoint_root(spark)
    stored = clean_accounts(Tables(spark, tables_dir).raw_accounts())
    mrr = (F.col("plan_precio") * F.col("num_usuarios")).alias("mrr")
    clean = stored.select("cliente_id", "snapshot_month", "segmento", F.col("tiempo_al_evento").alias("t"), "churn", mrr).checkpoint()
    months = clean.select(F.col("snapshot_month").alias("m")).distinct().checkpoint()
    horizons = F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizonte")
    groups = F.explode(F.array_compact(F.array("segmento", F.lit(ALL_SEGMENTS)))).alias("segmento")
    active = clean.where("churn = 0").withColumnRenamed("snapshot_month", "m")

    per_time = active.select("m", groups, "t", "mrr").groupBy("m", "segmento", "t").agg(F.count(F.lit(1)).alias("n"), F.sum("mrr").alias("mrr"))
    ahead = per_time.select("*", horizons).withColumn("end", F.col("t") + F.col("horizonte")).checkpoint()
    log_stay, none_stays = F.when(F.col("stay") > 0, F.ln("stay")).otherwise(0.0), (F.col("stay") <= 0).cast("int")
    steps = _hazards(clean, months).select("m", F.col("s").alias("x"), log_stay.alias("log"), none_stays.alias("none"))
    for time in ("t", "end"):
        steps = steps.union(ahead.select("m", time, F.lit(0.0), F.lit(0)).distinct())
    sums = running_totals(steps.groupBy("m", "x").agg(F.sum("log").alias("log"), F.sum("none").alias("none")), ["m"], ["x"], ["log", "none"]).checkpoint()
    now = sums.select("m", F.col("x").alias("t"), F.col("cum_log").alias("log0"), F.col("cum_none").alias("none0"))
    then = sums.select("m", F.col("x").alias("end"), F.col("cum_log").alias("log1"), F.col("cum_none").alias("none1"))
    stays = F.when(F.col("none1") > F.col("none0"), 0.0).otherwise(F.exp(F.col("log1") - F.col("log0")))
    key = ["m", "segmento", "horizonte"]
    expected = ahead.join(now, ["m", "t"]).join(then, ["m", "end"]).groupBy(*key).agg(
        F.sum("n").alias("n"), F.sum("mrr").alias("mrr_inicial"), F.sum(F.col("mrr") * stays).alias("mrr_esperado")
    )

    later = F.add_months("m", F.floor(F.col("horizonte") / DAYS_PER_ROW).cast("int")).alias("later")
    due = active.select("cliente_id", "m", "segmento", "mrr", horizons).select("*", later)
    there = active.select("cliente_id", F.col("m").alias("later"))
    stayed = due.join(there, ["cliente_id", "later"]).select("m", groups, "horizonte", "mrr").groupBy(*key).agg(F.sum("mrr").alias("stayed"))
    with_month = expected.select("*", later).join(F.broadcast(months.select(F.col("m").alias("later"), F.lit(0.0).alias("seen"))), "later", "left")
    table = with_month.join(stayed, key, "left").select(
        F.col("m").alias("periodo"), "segmento", "horizonte", "n", "mrr_inicial", "mrr_esperado",
        F.when(F.col("seen").isNotNull(), F.coalesce("stayed", "seen")).alias("mrr_real"),
    )
    out_path = out_path or fresh_work_path(spark, "revenue_forecast")
    table.write.mode("overwrite").parquet(out_path)
    return read_back(table, out_path)


# ---- reference SQL (DuckDB) --------------------------------------------------

EARLY_WARNING_SQL = f"""WITH {CLEAN_ROWS_SQL},
picked AS (
  SELECT s.cliente_id, r.role AS model, date_trunc('month', s.scored_at)::DATE AS m,
    arg_max(s.score, (s.scored_at, s.score_id)) AS score
  FROM score_log s JOIN model_registry r USING (model_id)
  WHERE r.role IN ('champion', 'challenger') AND s.score IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT p.model, p.m, f.snapshot_month AS f, f.churn AS y, p.score
  FROM picked p JOIN clean c ON c.cliente_id = p.cliente_id AND c.snapshot_month = p.m
  JOIN clean f ON f.cliente_id = p.cliente_id AND f.snapshot_month >= p.m
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model, m, f ORDER BY score)
    + (count(*) OVER (PARTITION BY model, m, f, score) - 1) / 2 AS place FROM pairs
)
SELECT model, m AS periodo_score, f AS periodo_churn, datediff('month', m, f)::INTEGER AS adelanto, count(*) AS n,
  sum(y)::BIGINT AS churners,
  CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
    THEN (sum(place) FILTER (y = 1) - sum(y) * (sum(y) + 1) / 2) / (sum(y) * sum(1 - y)) END AS auc_roc,
  CASE WHEN sum(y) > 0 THEN count(*) FILTER (y = 1 AND score >= 0.40) / sum(y) END AS avisados,
  CASE WHEN count(*) FILTER (score >= 0.40) > 0
    THEN count(*) FILTER (y = 1 AND score >= 0.40) / count(*) FILTER (score >= 0.40) END AS precision
FROM ranked GROUP BY model, m, f"""

REVENUE_FORECAST_SQL = f"""WITH {CLEAN_ROWS_SQL},
months AS (SELECT DISTINCT snapshot_month AS m FROM clean),
ends AS (
  SELECT DISTINCT m, tiempo_al_evento AS s FROM months JOIN clean ON snapshot_month <= m WHERE churn = 1
),
steps AS (
  SELECT m, s, 1 - count(*) FILTER (churn = 1 AND tiempo_al_evento = s) / count(*) AS stay
  FROM ends JOIN clean ON snapshot_month <= m AND tiempo_al_evento >= s AND tiempo_al_evento < s + 30 GROUP BY m, s
),
active AS (
  SELECT cliente_id, snapshot_month AS m, segmento, tiempo_al_evento AS t, plan_precio * num_usuarios AS mrr
  FROM clean WHERE churn = 0
),
times AS (SELECT DISTINCT m, t, h FROM active, (SELECT unnest([30, 60, 90, 180, 365]) AS h)),
stays AS (
  SELECT times.m, t, h, coalesce(product(stay), 1) AS p
  FROM times LEFT JOIN steps ON steps.m = times.m AND s > t AND s <= t + h GROUP BY ALL
),
rows AS (
  SELECT a.*, h, p, (a.m + to_months((h // 30)::INTEGER))::DATE AS f,
    EXISTS (SELECT 1 FROM active b WHERE b.cliente_id = a.cliente_id AND b.m = (a.m + to_months((h // 30)::INTEGER))::DATE) AS there
  FROM active a JOIN stays USING (m, t)
)
SELECT m AS periodo, seg AS segmento, h::INTEGER AS horizonte, count(*) AS n, sum(mrr) AS mrr_inicial, sum(mrr * p) AS mrr_esperado,
  CASE WHEN f IN (SELECT m FROM months) THEN coalesce(sum(mrr) FILTER (there), 0) END AS mrr_real
FROM (SELECT *, unnest([segmento, '(todos)']) AS seg FROM rows) WHERE seg IS NOT NULL GROUP BY m, seg, h, f"""
