"""Locations of the input tables inside a data folder.

A data folder holds one Parquet dataset per table: ``accounts``,
``score_log``, ``campaign_assignments``, ``model_registry`` and ``sales_regions``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.accounts import read_raw_accounts
from churnscope.sources.scores import read_campaigns, read_registry, read_score_log


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def raw_accounts(self) -> DataFrame:
        return read_raw_accounts(self.spark, self.path("accounts"))

    def score_log(self) -> DataFrame:
        return read_score_log(self.spark, self.path("score_log"))

    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.path("model_registry"))

    def campaigns(self) -> DataFrame:
        return read_campaigns(self.spark, self.path("campaign_assignments"))

    def regions(self) -> DataFrame:
        return self.spark.read.parquet(self.path("sales_regions"))
