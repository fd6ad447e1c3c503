"""Monthly account exports: reading, validation and the clean account table.

A raw export may hold exact repeated rows (a file loaded twice) and
re-exports of the same account and month with a later ``exported_at``. The
clean table keeps, per (cliente_id, snapshot_month), the row of the latest
export, with every measure typed and null-free.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.parsing import (
    count_or_zero,
    double_or_zero,
    is_plain_decimal,
    parse_price,
)
from churnscope.schema import (
    CLEAN_COLUMNS,
    COUNT_COLUMNS,
    RAW_ACCOUNTS_SCHEMA,
    REQUIRED_ACCOUNT_COLUMNS,
)


#: The latest month of a table without rows: a month in which there is nothing.
NO_MONTH = dt.date(1970, 1, 1)


class MissingSourceError(FileNotFoundError):
    """The source path does not exist."""


class MissingColumnsError(ValueError):
    """Required columns are absent from a source."""

    def __init__(self, path: str, missing: list[str]):
        self.path = path
        self.missing = missing
        super().__init__(f"{path}: required columns absent: {', '.join(missing)}")


def require_path(spark: SparkSession, path: str) -> None:
    """Fail with the path in the message when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise MissingSourceError(f"source not found: {path}")


def missing_columns(present: list[str], required: list[str]) -> list[str]:
    """Required column names that are not present, in required order."""
    have = set(present)
    return [c for c in required if c not in have]


def read_raw_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export with the declared schema.

    The file footer is checked first so an export without a required column
    fails naming the column instead of silently reading nulls.
    """
    require_path(spark, path)
    present = spark.read.parquet(path).columns
    missing = missing_columns(present, REQUIRED_ACCOUNT_COLUMNS)
    if missing:
        raise MissingColumnsError(path, missing)
    return spark.read.schema(RAW_ACCOUNTS_SCHEMA).parquet(path)


def _coerced(name: str) -> Column:
    if name in COUNT_COLUMNS:
        return count_or_zero(F.col(name)).alias(name)
    if name == "tiempo_al_evento":
        return double_or_zero(F.col(name)).alias(name)
    if name == "plan_precio":
        return parse_price(F.col(name)).alias(name)
    return F.col(name)


def clean_accounts(raw: DataFrame, first: bool = False) -> DataFrame:
    """One typed row per (cliente_id, snapshot_month), latest export wins; with
    ``first``, the first export does.

    Each column is taken with ``max_by(column, exported_at)`` in one grouped
    aggregate: Spark combines repeats map-side before the shuffle instead of
    sorting every re-export in a window, and because every column is its own
    aggregate, a query that uses a few columns has the others (such as the
    multi-KB notes) pruned from the Parquet scan. Rows equal in key and
    ``exported_at`` are copies, so a tie never decides between different
    contents. A filter on ``snapshot_month`` placed above this aggregate is
    pushed below it into the scan.
    """
    rest = [c for c in CLEAN_COLUMNS if c not in ("cliente_id", "snapshot_month", "exported_at")]
    pick, pick_by = (F.min, F.min_by) if first else (F.max, F.max_by)
    latest = raw.groupBy("cliente_id", "snapshot_month").agg(
        pick("exported_at").alias("exported_at"),
        *[pick_by(c, "exported_at").alias(c) for c in rest],
    )
    return latest.select(*[_coerced(c) for c in CLEAN_COLUMNS])


def load_clean_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export and return its clean rows."""
    return clean_accounts(read_raw_accounts(spark, path))


def month_bounds(raw: DataFrame) -> tuple[dt.date, dt.date]:
    """Earliest and greatest snapshot_month (one small aggregate); ``NO_MONTH``
    for a table without rows."""
    row = raw.agg(F.min("snapshot_month"), F.max("snapshot_month")).first()
    return row[0] or NO_MONTH, row[1] or NO_MONTH


def resolve_month(raw: DataFrame, month: dt.date | str | None, default: str = "latest") -> dt.date:
    """The month parameter of a job: as given, else the earliest or latest.

    Resolving the month to a literal lets the month filter reach the Parquet
    scan (row-group statistics, or partition pruning on a table written
    partitioned by month).
    """
    if month is not None:
        return month if isinstance(month, dt.date) else dt.date.fromisoformat(str(month))
    lo, hi = month_bounds(raw)
    return hi if default == "latest" else lo


def clean_month(clean: DataFrame, month: dt.date) -> DataFrame:
    """Clean rows of one snapshot month."""
    return clean.where(F.col("snapshot_month") == F.lit(month))


def write_clean_accounts(clean: DataFrame, path: str) -> None:
    """Write the clean table partitioned by snapshot_month.

    Dynamic partition overwrite replaces only the months present in
    ``clean``, so re-ingesting one month leaves the others untouched. Rows are
    brought together by month first, large months in several parts, so tasks don't
    each write a file for every month.
    """
    (
        clean.hint("rebalance", "snapshot_month").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_month")
        .parquet(path)
    )


def coercion_report(raw: DataFrame) -> DataFrame:
    """How raw values of the numeric export columns coerce to numbers.

    One pass over all raw rows (repeats included): per column the null count
    (NaN counts as null for tiempo_al_evento), unparsable price texts, the
    zeroed total, negatives after coercion and the coerced range.
    """
    numeric = COUNT_COLUMNS + ["tiempo_al_evento", "plan_precio"]
    aggs = []
    for c in numeric:
        raw_col = F.col(c)
        if c == "tiempo_al_evento":
            is_null = raw_col.isNull() | F.isnan(raw_col)
            coerced = double_or_zero(raw_col)
            unparsable = F.lit(False)
        elif c == "plan_precio":
            is_null = raw_col.isNull()
            coerced = parse_price(raw_col)
            unparsable = raw_col.isNotNull() & ~is_plain_decimal(raw_col)
        else:
            is_null = raw_col.isNull()
            coerced = count_or_zero(raw_col).cast("double")
            unparsable = F.lit(False)
        aggs += [
            F.count_if(is_null).alias(f"{c}__n_null"),
            F.count_if(unparsable).alias(f"{c}__n_unparsable"),
            F.count_if(coerced < 0).alias(f"{c}__n_negative"),
            F.min(coerced).alias(f"{c}__min"),
            F.max(coerced).alias(f"{c}__max"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n_null").alias("n_null"),
                F.col(f"{c}__n_unparsable").alias("n_unparsable"),
                F.col(f"{c}__n_negative").alias("n_negative"),
                F.col(f"{c}__min").cast("double").alias("min_value"),
                F.col(f"{c}__max").cast("double").alias("max_value"),
            )
            for c in numeric
        ]
    )
    return wide.select(F.inline(rows)).select(
        "column_name",
        "n_null",
        "n_unparsable",
        (F.col("n_null") + F.col("n_unparsable")).alias("n_zeroed"),
        "n_negative",
        "min_value",
        "max_value",
    )
