"""Ingest jobs: the clean account table, the current-state table, the
coercion report, header normalisation and table export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.parsing import normalize_header
from churnscope.plans.features import CLEAN_ROWS_SQL
from churnscope.schema import COUNT_COLUMNS
from churnscope.sources.accounts import clean_accounts, coercion_report, write_clean_accounts
from churnscope.session import fresh_work_path
from churnscope.sources.catalog import Tables
from churnscope.sources.current_state import current_state, merge_months
from churnscope.sources.sinks import export_table as write_export
from churnscope.sources.sinks import read_back, read_exported

EXPORT_COLUMNS = ["cliente_id", "snapshot_month", "segmento", "plan_precio", "churn"]


def ingest_accounts(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the clean account table partitioned by snapshot_month (to a new
    folder under the work folder unless ``out_path`` is given) and return it
    read back from the written table."""
    clean = clean_accounts(Tables(spark, tables_dir).raw_accounts())
    out_path = out_path or fresh_work_path(spark, "clean_accounts")
    write_clean_accounts(clean, out_path)
    return read_back(clean, out_path)


def merge_monthly_export(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every monthly export into the current-state table under
    ``state_dir`` and return the table. Only rows newer than their account's in
    the table are merged, so a rerun changes nothing, and neither the order in
    which exports arrive nor their parts matter."""
    state_dir = state_dir or fresh_work_path(spark, "current_state")
    clean = clean_accounts(Tables(spark, tables_dir).raw_accounts())
    return current_state(spark, merge_months(spark, clean, state_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coercion_report(Tables(spark, tables_dir).raw_accounts())


def header_variants(name: str) -> list[str]:
    """Raw header spellings an export tool produces for one column name."""
    spaced = name.replace("_", " ")
    return [
        name,
        f"  {name} ",
        name.upper(),
        spaced.title(),
        f" {spaced.title()} ($) ",
        f"{spaced.replace(' ', '  ')} (%)",
        f"% {spaced}",
    ]


def normalize_columns_of(spark: SparkSession, raw_names: list[str]) -> DataFrame:
    """(raw_name, normalized, collides) for a list of raw header names.

    The name list is a handful of strings per table, so it is normalised on
    the driver; collisions are counted with a small grouped job.
    """
    rows = [(n, normalize_header(n)) for n in dict.fromkeys(raw_names)]
    schema = T.StructType([T.StructField("raw_name", T.StringType()), T.StructField("normalized", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    counts = df.groupBy("normalized").agg(F.count(F.lit(1)).alias("_k"))
    return df.join(counts, "normalized").select("raw_name", "normalized", (F.col("_k") > 1).alias("collides"))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalisation of the accounts header and of stand-in raw spellings."""
    names = Tables(spark, tables_dir).raw_accounts().columns
    raw = [v for n in names for v in header_variants(n)]
    return normalize_columns_of(spark, raw)


def export_table(spark: SparkSession, tables_dir: str, out_path: str | None = None, fmt: str = "csv",
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Export the clean account columns an analyst shares and read them back."""
    out_path = out_path or fresh_work_path(spark, "export")
    clean = clean_accounts(Tables(spark, tables_dir).raw_accounts()).select(*EXPORT_COLUMNS)
    write_export(clean, out_path, fmt, partition_by)
    return read_exported(spark, out_path, clean.schema, fmt, partition_by)


# ---- reference SQL (DuckDB) --------------------------------------------------

INGEST_ACCOUNTS_SQL = f"WITH {CLEAN_ROWS_SQL}\nSELECT * FROM clean"
EXPORT_TABLE_SQL = f"WITH {CLEAN_ROWS_SQL}\nSELECT {', '.join(EXPORT_COLUMNS)} FROM clean"
MERGE_MONTHLY_EXPORT_SQL = f"""WITH {CLEAN_ROWS_SQL},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY snapshot_month DESC) AS _rn FROM clean) WHERE _rn = 1)
SELECT cliente_id, snapshot_month AS last_month, snapshot_month = (SELECT max(snapshot_month) FROM clean) AS is_active,
  segmento, region, tenure_meses, plan_precio, num_usuarios, churn, tiempo_al_evento, exported_at
FROM latest"""
COERCE_NUMERIC_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, 0::BIGINT AS n_unparsable,
  count(*) FILTER (WHERE {c} IS NULL) AS n_zeroed, count(*) FILTER (WHERE COALESCE({c}, 0) < 0) AS n_negative,
  min(COALESCE({c}, 0))::DOUBLE AS min_value, max(COALESCE({c}, 0))::DOUBLE AS max_value FROM accounts"""
        for c in COUNT_COLUMNS
    ]
    + [
        """SELECT 'tiempo_al_evento', count(*) FILTER (WHERE tiempo_al_evento IS NULL OR isnan(tiempo_al_evento)), 0,
  count(*) FILTER (WHERE tiempo_al_evento IS NULL OR isnan(tiempo_al_evento)),
  count(*) FILTER (WHERE COALESCE(CASE WHEN isnan(tiempo_al_evento) THEN NULL ELSE tiempo_al_evento END, 0) < 0),
  min(COALESCE(CASE WHEN isnan(tiempo_al_evento) THEN NULL ELSE tiempo_al_evento END, 0)),
  max(COALESCE(CASE WHEN isnan(tiempo_al_evento) THEN NULL ELSE tiempo_al_evento END, 0)) FROM accounts""",
        r"""SELECT 'plan_precio', count(*) FILTER (WHERE plan_precio IS NULL),
  count(*) FILTER (WHERE plan_precio IS NOT NULL AND NOT regexp_full_match(regexp_replace(plan_precio, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')),
  count(*) FILTER (WHERE plan_precio IS NULL OR NOT regexp_full_match(regexp_replace(plan_precio, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')),
  count(*) FILTER (WHERE p < 0), min(p), max(p)
FROM (SELECT plan_precio, CASE WHEN regexp_full_match(regexp_replace(plan_precio, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
      THEN CAST(regexp_replace(plan_precio, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS p FROM accounts)""",
    ]
)
