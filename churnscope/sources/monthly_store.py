"""Small results kept per month, so that a new month needs no older one again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class MonthlyStore:
    """One folder per month under ``folder``. A month counts as stored once its
    folder is complete, so a job that stops in between goes on from there."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _path(self, month: dt.date) -> str:
        return f"{self.folder}/month-{month.isoformat()}"

    def has(self, month: dt.date) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._path(month)}/_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def add(self, months: list[dt.date], result: Callable[[dt.date], DataFrame]) -> None:
        """Store ``result`` of every month that isn't there yet."""
        for month in months:
            if not self.has(month):
                result(month).write.mode("overwrite").parquet(self._path(month))

    def read(self, months: list[dt.date]) -> DataFrame:
        if not months:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._path(m) for m in months])
