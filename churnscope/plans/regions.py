"""Region tables by official sales region.

The exports hold free text such as ' norte'. The texts are matched to the list of
sales regions before anything is computed, so every region table counts them under
the listed name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.plans.feature_stats import friction_by_region_of
from churnscope.plans.features import with_row_features
from churnscope.plans.monitoring import psi_by_group_of
from churnscope.plans.scoring import scored_rows
from churnscope.plans.segmentation import region_quadrant_of, region_quadrant_pivot_of, region_risk_of
from churnscope.plans.survival import km_by_group_of
from churnscope.session import fresh_work_path
from churnscope.sources.accounts import clean_accounts, clean_month, resolve_month
from churnscope.sources.catalog import Tables


def region_key(region: Column) -> Column:
    """The text without white space of any kind at its ends, in lower case."""
    return F.lower(F.regexp_replace(region, r"(?U)^\s+|\s+$", ""))


def with_region_name(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``rows`` with the listed name of their region, null where none matches; of
    several matching names the one with the smallest region_id."""
    names = listed.groupBy(region_key(F.col("region_name")).alias("_key")).agg(F.min_by("region_name", "region_id").alias("region_name"))
    return rows.withColumn("_key", region_key(F.col("region"))).join(names, "_key", "left").drop("_key")


class OfficialRegionTables(Tables):
    """The tables of a data folder, accounts with listed region names only."""

    def raw_accounts(self) -> DataFrame:
        raw = super().raw_accounts()
        named = with_region_name(raw, self.regions()).withColumn("region", F.col("region_name"))
        return named.select(*raw.columns)


def region_map(spark: SparkSession, tables_dir: str, out_dir: str | None = None, month=None) -> DataFrame:
    """Write the map from stored region to listed name and every region table by
    listed name under ``out_dir``; return the map with the clean rows behind it."""
    out_dir = out_dir or fresh_work_path(spark, "regions")
    tables = Tables(spark, tables_dir)
    stored = clean_accounts(tables.raw_accounts()).where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n_filas"))
    with_region_name(stored, tables.regions()).select("region", "region_name", "n_filas").write.parquet(f"{out_dir}/region_map")

    official = OfficialRegionTables(spark, tables_dir)
    raw = tables.raw_accounts()
    latest, earliest = resolve_month(raw, month), resolve_month(raw, None, default="earliest")
    scored = scored_rows(official, latest, ["tiempo_al_evento"]).checkpoint()
    side_tables = {
        "friction_by_region": friction_by_region_of(with_row_features(clean_month(clean_accounts(official.raw_accounts()), latest))),
        "region_quadrant": region_quadrant_of(scored),
        "region_quadrant_pivot": region_quadrant_pivot_of(scored),
        "region_risk": region_risk_of(scored),
        "psi_by_region": psi_by_group_of(official, earliest, "region"),
        "km_by_region": km_by_group_of(scored, "region"),
    }
    for name, table in side_tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/region_map")
