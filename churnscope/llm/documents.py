"""Reading document tables and picking single rows out of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.session import fresh_work_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again: cuts lineage like
    a checkpoint, and Spark plans on with the table's true size."""
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``max_bytes`` of text.

    One text that is longer by itself makes a slice of its own, so a task's
    working memory follows the longest text, not the number of rows.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def row_key(doc_id: str = "doc_id", text: str = "text"):
    """A never-null key that tells rows of different id or text apart.

    Structs compare null fields as equal, so rows without an id or a text
    have a key too. Only exact repeats of an (id, text) pair share one.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("content"), F.col(text).isNull().alias("empty"))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` stands in ``keys`` (one column,
    ``key``), one row for each key, with exactly the columns of ``docs``."""
    packed = docs.select(row_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    once = Window.partitionBy("key").orderBy("key")
    return (
        packed.join(keys.select("key"), "key", "left_semi")
        .withColumn("nth", F.row_number().over(once))
        .where("nth = 1")
        .select("row.*")
    )
