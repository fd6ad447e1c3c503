"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["accounts", "score_log", "campaign_assignments", "model_registry"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v if not (isinstance(v, float) and math.isnan(v)) else None, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, digits: int = 9) -> None:
    """Same columns (by name) and the same rows as a multiset, floats to
    ``digits`` significant digits."""
    assert set(spark_df.columns) == set(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    cols = list(ref_df.columns)
    left = _rows(spark_df.astype(object).where(spark_df.notna(), None), cols, digits)
    right = _rows(ref_df.astype(object).where(ref_df.notna(), None), cols, digits)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
