"""Production monitoring: score stability per month, feature drift, the
champion-challenger test, the alert table and the scoring-log quality report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.features import psi_label
from churnscope.operators.bootstrap import auc_difference, paired_auc_bootstrap, ranking_gaps
from churnscope.operators.distribution import histogram
from churnscope.operators.drift import ks_two_sample, psi_against_reference, psi_table
from churnscope.plans.features import CLEAN_ROWS_SQL, EARLIEST_MONTH_SQL, LATEST_MONTH_SQL, feature_table
from churnscope.plans.scoring import champion_ids, evaluation_rows_for
from churnscope.schema import FEATURES
from churnscope.sources.accounts import clean_accounts, month_bounds, resolve_month
from churnscope.session import checkpoint_root, fresh_work_path
from churnscope.sources.catalog import Tables
from churnscope.sources.scores import latest_scores_by_month, models_by_role

PSI_ACTIONS = ["Ninguna", "Investigar origen del drift", "REENTRENAR EL MODELO INMEDIATAMENTE"]


def monthly_champion_scores(
    tables: Tables, extra: Sequence[str] = (), months: list[dt.date] | None = None
) -> DataFrame:
    """Scored rows of every month, or of ``months``: (month, cliente_id,
    churn_score, extra...).

    A clean account row of month m joined to its latest champion score of
    calendar month m, for all months in one pass.
    """
    extra = list(extra)
    clean = clean_accounts(tables.raw_accounts())
    if months:
        clean = clean.where(F.col("snapshot_month").isin(months))
    clean = clean.select(
        "cliente_id", F.col("snapshot_month").alias("month"), *extra
    )
    scores = latest_scores_by_month(tables.score_log(), champion_ids(tables), months)
    return clean.join(scores, ["cliente_id", "month"], "inner").select(
        "month", "cliente_id", F.col("score").alias("churn_score"), *extra
    )


def psi(spark: SparkSession, tables_dir: str, reference_month=None, month=None) -> DataFrame:
    """PSI of champion scores, reference month R against month M, per bin."""
    tables = Tables(spark, tables_dir)
    raw = tables.raw_accounts()
    r = resolve_month(raw, reference_month, default="earliest")
    m = resolve_month(raw, month)
    scored = monthly_champion_scores(tables, months=[r, m])
    samples = scored.where(F.col("month") == F.lit(r)).select(F.lit("expected").alias("sample"), F.col("churn_score").alias("score")).unionByName(
        scored.where(F.col("month") == F.lit(m)).select(F.lit("actual").alias("sample"), F.col("churn_score").alias("score"))
    )
    return psi_table(samples)


def psi_by_period_of(scored: DataFrame, r: dt.date) -> DataFrame:
    """PSI of every later month against R in one grouped job.

    The reference month is binned and counted once; each later month is
    binned and counted per month; only the (month, bin) count tables meet.
    """
    ref = scored.where(F.col("month") == F.lit(r)).select(F.col("churn_score").alias("score"))
    later = scored.where(F.col("month") > F.lit(r)).select(F.col("month").alias("periodo"), F.col("churn_score").alias("score"))
    table = psi_against_reference(ref, later, "periodo")
    per = table.groupBy("periodo").agg(F.first("n").alias("n"), F.first("psi").alias("psi"))
    return per.select("periodo", "n", "psi", psi_label(F.col("psi")).alias("etiqueta"))


def psi_by_period(spark: SparkSession, tables_dir: str, reference_month=None) -> DataFrame:
    tables = Tables(spark, tables_dir)
    r = resolve_month(tables.raw_accounts(), reference_month, default="earliest")
    return psi_by_period_of(monthly_champion_scores(tables), r)


def psi_by_group_of(tables: Tables, r: dt.date, group: str) -> DataFrame:
    """PSI of champion scores per later month and value of ``group``, each
    group against its own scores in reference month R.

    Group values are taken as stored; null values and values absent from
    the reference month are left out. Both sides are counted per (month,
    group, bin) before they meet, so no group's reference rows are copied
    per month.
    """
    scored = monthly_champion_scores(tables, [group]).where(F.col(group).isNotNull())
    ref = scored.where(F.col("month") == F.lit(r)).select(group, F.col("churn_score").alias("score"))
    later = scored.where(F.col("month") > F.lit(r))
    actual = later.select(F.col("month").alias("periodo"), group, F.col("churn_score").alias("score"))
    table = psi_against_reference(ref, actual, "periodo", [group], reference_keys_only=True)
    per = table.groupBy("periodo", group).agg(F.first("n").alias("n"), F.first("psi").alias("psi"))
    return per.select("periodo", group, "n", "psi", psi_label(F.col("psi")).alias("etiqueta"))


def psi_by_segment(spark: SparkSession, tables_dir: str, reference_month=None) -> DataFrame:
    """PSI of champion scores per later month and segment against that
    segment in the reference month: shows which segment moves a drift alert."""
    tables = Tables(spark, tables_dir)
    r = resolve_month(tables.raw_accounts(), reference_month, default="earliest")
    return psi_by_group_of(tables, r, "segmento")


def psi_by_region(spark: SparkSession, tables_dir: str, reference_month=None) -> DataFrame:
    """PSI of champion scores per later month and region against that region
    in the reference month: shows where a month's score shift comes from."""
    tables = Tables(spark, tables_dir)
    r = resolve_month(tables.raw_accounts(), reference_month, default="earliest")
    return psi_by_group_of(tables, r, "region")


def drift_rows(tables: Tables, r: dt.date, m: dt.date) -> DataFrame:
    """(feature, sample, value) of the feature tables of R ('a') and M ('b')."""
    clean = clean_accounts(tables.raw_accounts()).where(F.col("snapshot_month").isin([r, m]))
    feats = feature_table(clean, keys=["snapshot_month"], materialize=True)
    vals = F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("value")) for f in FEATURES])
    # A month compared with itself belongs to both samples.
    samples = F.array_compact(F.array(*[F.when(F.col("snapshot_month") == F.lit(x), F.lit(name)) for x, name in ((r, "a"), (m, "b"))]))
    return feats.select(F.explode(samples).alias("sample"), vals.alias("values")).select("sample", F.inline("values")).select("feature", "sample", "value")


def ks_drift_of(tables: Tables, r: dt.date, m: dt.date) -> DataFrame:
    ks = ks_two_sample(drift_rows(tables, r, m), ["feature"])
    order = F.create_map(*[x for i, f in enumerate(FEATURES) for x in (F.lit(f), F.lit(i))])
    # 29 rows: a small, unpartitioned window.
    w = Window.orderBy(F.col("ks_stat").desc(), order[F.col("feature")].asc())
    return ks.select(
        "feature", "ks_stat", "ks_p", (F.col("ks_p") < 0.05).alias("drifted")
    ).withColumn("rank", F.row_number().over(w).cast("int"))


def ks_drift(spark: SparkSession, tables_dir: str, reference_month=None, month=None) -> DataFrame:
    tables = Tables(spark, tables_dir)
    lo, hi = month_bounds(tables.raw_accounts())
    r = resolve_month(tables.raw_accounts(), reference_month) if reference_month else lo
    m = resolve_month(tables.raw_accounts(), month) if month else hi
    return ks_drift_of(tables, r, m)


def paired_rows(tables: Tables, month) -> DataFrame:
    """Accounts of month M scored by both models: (cliente_id, y, s_champ, s_chall)."""
    rows = evaluation_rows_for(tables, month)
    return rows.groupBy("cliente_id").agg(
        F.first("y").alias("y"),
        F.max(F.when(F.col("model") == "champion", F.col("score"))).alias("s_champ"),
        F.max(F.when(F.col("model") == "challenger", F.col("score"))).alias("s_chall"),
    ).where(F.col("s_champ").isNotNull() & F.col("s_chall").isNotNull())


def champion_challenger_of(pairs: DataFrame, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Exact AUC difference and paired-bootstrap summary with a decision."""
    gaps = ranking_gaps(pairs)
    stats = paired_auc_bootstrap(gaps, replicates, seed).agg(
        F.avg("diff").alias("mean_diff"),
        F.percentile("diff", F.array(F.lit(0.025), F.lit(0.975))).alias("_ci"),
        F.avg((F.col("diff") > 0).cast("double")).alias("_gt"),
        F.avg((F.col("diff") < 0).cast("double")).alias("_lt"),
    )
    out = auc_difference(gaps).crossJoin(stats).select(
        "n",
        "auc_diff",
        "mean_diff",
        F.col("_ci")[0].alias("ci_low"),
        F.col("_ci")[1].alias("ci_high"),
        (2 * F.least(F.col("_gt"), F.col("_lt"))).alias("p_value"),
    )
    sig = F.coalesce(F.col("p_value") < 0.05, F.lit(False))
    decision = F.when(sig & ~(F.col("mean_diff") > 0), F.lit("Evaluar promoción del Challenger")).otherwise(
        F.lit("Mantener Champion")
    )
    return out.select("*", sig.alias("significant"), decision.alias("decision"))


def champion_challenger(spark: SparkSession, tables_dir: str, month=None, replicates: int = 1000) -> DataFrame:
    return champion_challenger_of(paired_rows(Tables(spark, tables_dir), month), replicates)


def bootstrap_histogram_of(diffs: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of replicate AUC differences with running shares."""
    cells = histogram(diffs, "diff", bins)
    width = (F.col("hi") - F.col("lo")) / bins
    # One row per bin.
    upto = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return cells.select(
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("desde"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("hasta"),
        "n",
        (F.sum("n").over(upto) / F.sum("n").over(everything)).alias("pct_acumulado"),
    )


def bootstrap_histogram(spark: SparkSession, tables_dir: str, month=None, replicates: int = 1000) -> DataFrame:
    """Distribution of the AUC differences behind the champion-challenger decision."""
    gaps = ranking_gaps(paired_rows(Tables(spark, tables_dir), month))
    return bootstrap_histogram_of(paired_auc_bootstrap(gaps, replicates).checkpoint(eager=True))


def score_density_of(scored: DataFrame, r: dt.date, bins: int = 30) -> DataFrame:
    """Score density of every month after R beside that of R, on common bins."""
    cells = histogram(scored.where(F.col("month") >= F.lit(r)), "churn_score", bins, group="month", group_alias="periodo")
    cells = cells.withColumn("periodo", F.col("periodo").cast("date"))
    reference = cells.where(F.col("periodo") == F.lit(r)).select("bin", F.col("densidad").alias("densidad_ref"))
    return cells.where(F.col("periodo") > F.lit(r)).join(F.broadcast(reference), "bin", "left").select(
        "periodo", "bin", "lo", "hi", "n", "densidad", "densidad_ref"
    )


def score_density(spark: SparkSession, tables_dir: str, reference_month=None) -> DataFrame:
    """Where on the score scale each month departs from the reference month."""
    tables = Tables(spark, tables_dir)
    r = resolve_month(tables.raw_accounts(), reference_month, default="earliest")
    checkpoint_root(spark)
    return score_density_of(monthly_champion_scores(tables).select("month", "churn_score").checkpoint(eager=True), r)


def alerts_of(psi_rows: DataFrame, drift: DataFrame, cc: DataFrame, names: tuple[str, str]) -> DataFrame:
    """The alert table from PSI per month, drift of the last month and the
    champion-challenger result (three small inputs, one union)."""
    psi_part = psi_rows.select(
        F.lit("PSI").alias("tipo"),
        F.concat(F.lit("Score — "), F.date_format("periodo", "yyyy-MM")).alias("metrica"),
        F.col("psi").alias("valor"),
        F.col("etiqueta").alias("estado"),
        F.when(F.col("psi") < 0.10, F.lit(PSI_ACTIONS[0]))
        .when(F.col("psi") < 0.20, F.lit(PSI_ACTIONS[1]))
        .otherwise(F.lit(PSI_ACTIONS[2]))
        .alias("accion"),
    )
    order = F.create_map(*[x for i, f in enumerate(FEATURES) for x in (F.lit(f), F.lit(i))])
    drifted = drift.where(F.col("drifted")).select(order[F.col("feature")].alias("o"), "feature")
    summary = drifted.agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("o", "feature"))).alias("names"),
    )
    first3 = F.array_join(F.transform(F.slice(F.col("names"), 1, 3), lambda s: s["feature"]), ", ")
    drift_part = summary.select(
        F.lit("Feature Drift").alias("tipo"),
        F.lit("N features con drift (último mes)").alias("metrica"),
        F.col("n").cast("double").alias("valor"),
        F.when(F.col("n") > 0, F.lit("Drift detectado")).otherwise(F.lit("Estable")).alias("estado"),
        F.when(
            F.col("n") > 0,
            F.concat(F.lit("Revisar: "), first3, F.when(F.col("n") > 3, F.lit("...")).otherwise(F.lit(""))),
        ).otherwise(F.lit("Sin acción requerida")).alias("accion"),
    )
    cc_part = cc.select(
        F.lit("Champion-Challenger").alias("tipo"),
        F.lit(f"{names[0]} vs {names[1]}").alias("metrica"),
        F.col("p_value").alias("valor"),
        F.when(F.col("significant"), F.lit("Significativo")).otherwise(F.lit("No significativo")).alias("estado"),
        F.when(F.col("significant"), F.lit("Evaluar promoción del Challenger")).otherwise(F.lit("Mantener Champion")).alias("accion"),
    )
    return psi_part.unionByName(drift_part).unionByName(cc_part)


def _model_names(tables: Tables) -> tuple[str, str]:
    roles = models_by_role(tables.registry(), ["champion", "challenger"])
    by_role = {role: name for role, name in roles.values()}
    return by_role.get("champion", ""), by_role.get("challenger", "")


def alerts(spark: SparkSession, tables_dir: str, reference_month=None, month=None, replicates: int = 1000,
           out_path: str | None = None) -> DataFrame:
    """Write the alert table to ``out_path`` (default: a new folder under the
    work folder) and return what was written."""
    tables = Tables(spark, tables_dir)
    lo, hi = month_bounds(tables.raw_accounts())
    r = resolve_month(tables.raw_accounts(), reference_month) if reference_month else lo
    m = resolve_month(tables.raw_accounts(), month) if month else hi
    found = alerts_of(
        psi_by_period_of(monthly_champion_scores(tables), r),
        ks_drift_of(tables, r, m),
        champion_challenger_of(paired_rows(tables, m), replicates),
        _model_names(tables),
    )
    out_path = out_path or fresh_work_path(spark, "alerts")
    found.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def monitoring_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, reference_month=None, month=None,
                   replicates: int = 1000) -> DataFrame:
    """Write PSI per month, KS drift, the champion-challenger result and the
    alert table under ``out_dir``; each input table is computed once and the
    alerts are built from the written copies."""
    out_dir = out_dir or fresh_work_path(spark, "monitoring")
    tables = Tables(spark, tables_dir)
    lo, hi = month_bounds(tables.raw_accounts())
    r = resolve_month(tables.raw_accounts(), reference_month) if reference_month else lo
    m = resolve_month(tables.raw_accounts(), month) if month else hi
    psi_by_period_of(monthly_champion_scores(tables), r).write.mode("overwrite").parquet(f"{out_dir}/psi_by_period")
    ks_drift_of(tables, r, m).write.mode("overwrite").parquet(f"{out_dir}/ks_drift")
    champion_challenger_of(paired_rows(tables, m), replicates).write.mode("overwrite").parquet(f"{out_dir}/champion_challenger")
    table = alerts_of(
        spark.read.parquet(f"{out_dir}/psi_by_period"),
        spark.read.parquet(f"{out_dir}/ks_drift"),
        spark.read.parquet(f"{out_dir}/champion_challenger"),
        _model_names(tables),
    )
    table.write.mode("overwrite").parquet(f"{out_dir}/alerts")
    return spark.read.parquet(f"{out_dir}/alerts")


def monitor_report(spark: SparkSession, tables_dir: str, reference_month=None, drift_out: str | None = None) -> DataFrame:
    """PSI per later month with the number of drifted features of the last
    month on every row; the per-feature drift table (4 decimals) is written
    to ``drift_out`` (a new folder under the work folder by default)."""
    drift_out = drift_out or fresh_work_path(spark, "feature_drift")
    tables = Tables(spark, tables_dir)
    lo, hi = month_bounds(tables.raw_accounts())
    r = resolve_month(tables.raw_accounts(), reference_month) if reference_month else lo
    drift = ks_drift_of(tables, r, hi)
    drift.select(
        "feature", F.bround("ks_stat", 4).alias("ks_stat"), F.bround("ks_p", 4).alias("ks_p"), "drifted"
    ).write.mode("overwrite").parquet(drift_out)
    n_drifted = spark.read.parquet(drift_out).agg(F.count_if(F.col("drifted")).alias("n_drifted"))
    per = psi_by_period_of(monthly_champion_scores(tables), r)
    return per.crossJoin(n_drifted).select("periodo", "psi", "etiqueta", "n_drifted")


def score_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality of the scoring log per model.

    Copies are collapsed per score_id first, then per (model, day, account),
    so the reseller account is a single row before the join with the account
    keys; no step holds a hot key.
    """
    tables = Tables(spark, tables_dir)
    log = tables.score_log().select(
        "model_id",
        F.col("scored_at").cast("date").alias("dia"),
        "cliente_id",
        "score_id",
        (F.col("ingested_at") > F.col("scored_at") + F.expr("INTERVAL 24 HOURS")).alias("late"),
        F.col("score").isNull().alias("null_score"),
    )
    per_id = log.groupBy("model_id", "dia", "cliente_id", "score_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("late").cast("int")).alias("late"),
        F.max(F.col("null_score").cast("int")).alias("null_score"),
    )
    per_account = per_id.groupBy("model_id", "dia", "cliente_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.sum("late").alias("late"),
        F.sum("null_score").alias("null_score"),
    )
    known = tables.raw_accounts().select("cliente_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_account.join(known, "cliente_id", "left")
    return flagged.groupBy("model_id", "dia").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        (F.sum("rows") - F.sum("ids")).cast("bigint").alias("n_repeated"),
        F.sum("late").cast("bigint").alias("n_late"),
        F.sum("null_score").cast("bigint").alias("n_null_score"),
        F.sum(F.when(F.col("_known").isNull(), F.col("ids")).otherwise(0)).cast("bigint").alias("n_orphan"),
        F.count(F.lit(1)).alias("n_accounts"),
    )


def score_freshness_of(accounts: DataFrame, score_log: DataFrame, model_ids: list[int], stale_days: float = 31.0) -> DataFrame:
    """Age of each account's latest production score at the end of each month.

    ``accounts`` holds (cliente_id, month); ``score_log`` the raw log. The
    latest non-null score of ``model_ids`` at or before the month's end (the
    first instant of the next month) may come from any earlier month. The
    log is first reduced to its latest instant per (account, calendar month),
    an aggregate with a map-side partial step, so the reseller account that
    holds a large share of the log is a handful of rows before the shuffle.
    A running maximum over each account's months then answers the as-of
    question without a range join. Accounts never scored get a null age and
    count as stale.
    """
    per_month = (
        score_log.where(F.col("model_id").isin(model_ids) & F.col("score").isNotNull())
        .groupBy("cliente_id", F.trunc(F.col("scored_at").cast("date"), "month").alias("month"))
        .agg(F.max("scored_at").alias("scored_at"))
        .select("cliente_id", "month", "scored_at", F.lit(False).alias("_is_account"))
    )
    wanted = accounts.select(
        "cliente_id", "month", F.lit(None).cast("timestamp_ntz").alias("scored_at"), F.lit(True).alias("_is_account")
    )
    # Within a month the score row sorts before the account row, so a score
    # of month m counts at the end of month m.
    upto = Window.partitionBy("cliente_id").orderBy("month", "_is_account").rowsBetween(Window.unboundedPreceding, 0)
    as_of = per_month.unionByName(wanted).withColumn("last_scored_at", F.max("scored_at").over(upto))
    # The gap is a day-to-second interval, exact to the microsecond and
    # free of the session time zone.
    gap = F.add_months(F.col("month"), 1).cast("timestamp_ntz") - F.col("last_scored_at")
    age = (
        F.extract(F.lit("DAY"), gap) * 86400
        + F.extract(F.lit("HOUR"), gap) * 3600
        + F.extract(F.lit("MINUTE"), gap) * 60
        + F.extract(F.lit("SECOND"), gap)
    ).cast("double") / F.lit(86400.0)
    return as_of.where(F.col("_is_account")).select(
        "cliente_id",
        "month",
        "last_scored_at",
        age.alias("age_days"),
        (F.col("last_scored_at").isNull() | (age > F.lit(stale_days))).alias("stale"),
    )


def score_freshness(spark: SparkSession, tables_dir: str, stale_days: float = 31.0) -> DataFrame:
    """Per account and snapshot month, how old the latest champion score is
    at month end, and whether it is older than ``stale_days``.

    A stale score was computed from inputs the account has since changed,
    so its quadrant and priority are out of date.
    """
    tables = Tables(spark, tables_dir)
    accounts = clean_accounts(tables.raw_accounts()).select("cliente_id", F.col("snapshot_month").alias("month"))
    return score_freshness_of(accounts, tables.score_log(), champion_ids(tables), stale_days)


# ---- reference SQL (DuckDB) --------------------------------------------------

_PSI_BIN_SQL = (
    "CASE WHEN score >= 0 AND score <= 1 THEN ("
    + " + ".join(f"(score >= {i * 0.1!r}::DOUBLE)::INTEGER" for i in range(1, 10))
    + ") END"
)
_MONTHLY_SCORES_SQL = f"""WITH {CLEAN_ROWS_SQL},
ms AS (
  SELECT cliente_id, m AS month, score FROM (
    SELECT cliente_id, score, date_trunc('month', scored_at)::DATE AS m,
           row_number() OVER (PARTITION BY cliente_id, model_id, date_trunc('month', scored_at)
                              ORDER BY scored_at DESC, score_id DESC) AS _rn
    FROM score_log
    WHERE model_id IN (SELECT model_id FROM model_registry WHERE role = 'champion') AND score IS NOT NULL
  ) WHERE _rn = 1
),
sr AS (SELECT c.snapshot_month AS month, ms.score FROM clean c JOIN ms ON c.cliente_id = ms.cliente_id AND c.snapshot_month = ms.month),
b AS (SELECT month, {_PSI_BIN_SQL} AS bin FROM sr),
tot AS (SELECT month, count(*) AS n FROM b GROUP BY month),
cnt AS (SELECT month, bin, count(*) AS c FROM b WHERE bin IS NOT NULL GROUP BY month, bin),
sh AS (SELECT t.month, g.bin, t.n, CASE WHEN COALESCE(cnt.c, 0) = 0 THEN 1e-4 ELSE cnt.c / t.n END AS share
       FROM tot t CROSS JOIN range(10) g(bin) LEFT JOIN cnt ON cnt.month = t.month AND cnt.bin = g.bin),
ref AS (SELECT bin, share AS e FROM sh WHERE month = {EARLIEST_MONTH_SQL}),
per AS (SELECT sh.month, sh.bin, sh.n, ref.e AS share_ref, sh.share AS share_act,
               (sh.share - ref.e) * ln(sh.share / ref.e) AS term FROM sh JOIN ref USING (bin))"""

PSI_SQL = (
    _MONTHLY_SCORES_SQL
    + f"""
SELECT bin::INTEGER AS bin, share_ref, share_act, sum(term) OVER () AS psi
FROM per WHERE month = {LATEST_MONTH_SQL}"""
)
PSI_BY_PERIOD_SQL = (
    _MONTHLY_SCORES_SQL
    + f"""
SELECT month AS periodo, n, sum(term) AS psi,
  CASE WHEN sum(term) < 0.10 THEN 'Estable' WHEN sum(term) < 0.20 THEN 'Leve' ELSE 'Reentrenar' END AS etiqueta
FROM per WHERE month > {EARLIEST_MONTH_SQL} GROUP BY month, n"""
)
SCORE_LOG_QUALITY_SQL = """WITH d AS (
  SELECT DISTINCT model_id, scored_at::DATE AS dia, cliente_id, score_id,
         ingested_at > scored_at + INTERVAL 24 HOUR AS late, score IS NULL AS null_score
  FROM score_log
),
r AS (SELECT model_id, scored_at::DATE AS dia, count(*) AS n_rows, count(DISTINCT score_id) AS ids,
             count(DISTINCT cliente_id) AS n_accounts FROM score_log GROUP BY ALL),
k AS (SELECT DISTINCT cliente_id FROM accounts)
SELECT r.model_id, r.dia, r.n_rows, r.n_rows - r.ids AS n_repeated,
  count(*) FILTER (WHERE d.late) AS n_late, count(*) FILTER (WHERE d.null_score) AS n_null_score,
  count(*) FILTER (WHERE k.cliente_id IS NULL) AS n_orphan, r.n_accounts
FROM r JOIN d USING (model_id, dia) LEFT JOIN k ON k.cliente_id = d.cliente_id
GROUP BY r.model_id, r.dia, r.n_rows, r.ids, r.n_accounts"""

SCORE_DENSITY_SQL = (
    _MONTHLY_SCORES_SQL
    + f""",
lim AS (SELECT min(score) AS lo, max(score) AS hi FROM sr),
hb AS (SELECT month, CASE WHEN hi = lo THEN 0 ELSE least(29, floor((score - lo) / ((hi - lo) / 30))) END::INTEGER AS bin FROM sr, lim),
hc AS (SELECT month, bin, count(*) AS c FROM hb GROUP BY month, bin),
hd AS (SELECT t.month, g.bin::INTEGER AS bin, COALESCE(hc.c, 0) AS n, lo, hi,
              CASE WHEN hi > lo THEN COALESCE(hc.c, 0) / (t.n * ((hi - lo) / 30)) END AS densidad
       FROM tot t CROSS JOIN range(30) g(bin) CROSS JOIN lim LEFT JOIN hc ON hc.month = t.month AND hc.bin = g.bin)
SELECT a.month AS periodo, a.bin, a.lo, a.hi, a.n, a.densidad, r.densidad AS densidad_ref
FROM hd a LEFT JOIN hd r ON r.bin = a.bin AND r.month = {EARLIEST_MONTH_SQL}
WHERE a.month > {EARLIEST_MONTH_SQL}"""
)


def _psi_by_group_sql(g: str) -> str:
    """PSI per later month and value of column ``g``, each value against itself in the earliest month."""
    return f"""WITH {CLEAN_ROWS_SQL},
ms AS (
  SELECT cliente_id, m AS month, score FROM (
    SELECT cliente_id, score, date_trunc('month', scored_at)::DATE AS m,
           row_number() OVER (PARTITION BY cliente_id, model_id, date_trunc('month', scored_at)
                              ORDER BY scored_at DESC, score_id DESC) AS _rn
    FROM score_log
    WHERE model_id IN (SELECT model_id FROM model_registry WHERE role = 'champion') AND score IS NOT NULL
  ) WHERE _rn = 1
),
sr AS (SELECT c.snapshot_month AS month, c.{g}, ms.score FROM clean c
       JOIN ms ON c.cliente_id = ms.cliente_id AND c.snapshot_month = ms.month WHERE c.{g} IS NOT NULL),
b AS (SELECT month, {g}, {_PSI_BIN_SQL} AS bin FROM sr),
tot AS (SELECT month, {g}, count(*) AS n FROM b GROUP BY month, {g}),
cnt AS (SELECT month, {g}, bin, count(*) AS c FROM b WHERE bin IS NOT NULL GROUP BY month, {g}, bin),
sh AS (SELECT t.month, t.{g}, g.bin, t.n, CASE WHEN COALESCE(cnt.c, 0) = 0 THEN 1e-4 ELSE cnt.c / t.n END AS share
       FROM tot t CROSS JOIN range(10) g(bin)
       LEFT JOIN cnt ON cnt.month = t.month AND cnt.{g} = t.{g} AND cnt.bin = g.bin),
ref AS (SELECT {g}, bin, share AS e FROM sh WHERE month = {EARLIEST_MONTH_SQL})
SELECT sh.month AS periodo, sh.{g}, sh.n, sum((sh.share - ref.e) * ln(sh.share / ref.e)) AS psi,
  CASE WHEN sum((sh.share - ref.e) * ln(sh.share / ref.e)) < 0.10 THEN 'Estable'
       WHEN sum((sh.share - ref.e) * ln(sh.share / ref.e)) < 0.20 THEN 'Leve' ELSE 'Reentrenar' END AS etiqueta
FROM sh JOIN ref USING ({g}, bin) WHERE sh.month > {EARLIEST_MONTH_SQL}
GROUP BY sh.month, sh.{g}, sh.n"""


PSI_BY_SEGMENT_SQL = _psi_by_group_sql("segmento")
PSI_BY_REGION_SQL = _psi_by_group_sql("region")

SCORE_FRESHNESS_SQL = f"""WITH {CLEAN_ROWS_SQL},
s AS (SELECT cliente_id, scored_at FROM score_log
      WHERE model_id IN (SELECT model_id FROM model_registry WHERE role = 'champion') AND score IS NOT NULL),
a AS (SELECT c.cliente_id, c.snapshot_month AS month, max(s.scored_at) AS last_scored_at
      FROM clean c LEFT JOIN s ON s.cliente_id = c.cliente_id AND s.scored_at < (c.snapshot_month + INTERVAL 1 MONTH)
      GROUP BY c.cliente_id, c.snapshot_month)
SELECT cliente_id, month, last_scored_at,
  (epoch((month + INTERVAL 1 MONTH)::TIMESTAMP) - epoch(last_scored_at)) / 86400.0 AS age_days,
  last_scored_at IS NULL OR (epoch((month + INTERVAL 1 MONTH)::TIMESTAMP) - epoch(last_scored_at)) / 86400.0 > 31 AS stale
FROM a"""
