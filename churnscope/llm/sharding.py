"""Global shuffle of a corpus into shards, in two passes.

The first pass scatters records by a seeded hash into buckets small enough for
a task's memory. The second orders each bucket by the same hash, shuffles it
with Fisher-Yates from a seed of its own and writes it. Buckets follow one
another, and the shards are equal pieces of that sequence, so their sizes differ
by one record at most. Everything depends on the records and
the seed alone: a task that runs again gives the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.llm.documents import read_documents
from churnscope.session import fresh_work_path

SHARDS = 40
#: Text bytes a bucket holds on average; a task shuffles one bucket at a time.
BUCKET_BYTES = 8 << 20
#: Bytes a record takes beside its text.
RECORD_BYTES = 16


def _fisher_yates(n: int, seed: int) -> np.ndarray:
    order = np.arange(n)
    draws = np.random.default_rng(seed).random(n)
    for i in range(n - 1, 0, -1):
        j = int(draws[i] * (i + 1))
        order[i], order[j] = order[j], order[i]
    return order


def write_shuffled(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 7) -> None:
    """Write all rows of ``docs`` in shuffled order to a dataset partitioned
    by ``shard``, with the columns ``slot`` (place in the shard, from 0) and
    ``record``, which holds the columns of ``docs``."""
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES
    rows, total = docs.agg(F.count(F.lit(1)), F.sum(size.cast("bigint"))).first()
    buckets = max(1, math.ceil((total or 0) / BUCKET_BYTES))
    # The text's hash spreads rows that share an id.
    place = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    bucket = F.pmod(place, F.lit(buckets)).cast("int")
    counts = np.zeros(buckets, np.int64)
    for number, n in docs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1))).toLocalIterator():
        counts[number] = n
    first = spark.sparkContext.broadcast(np.cumsum(counts) - counts)

    def write(number: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = pa.Table.from_batches(parts).column("record").combine_chunks()
        at = first.value[number] + np.arange(len(records))
        shard = at * shards // rows
        slot = at - -(-shard * rows // shards)
        order = _fisher_yates(len(records), seed * 1_000_003 + number)
        yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int32)), pa.array(slot), records.take(pa.array(order))], ["shard", "slot", "record"])

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = None
        for batch in batches:
            numbers = batch.column("bucket").to_numpy()
            cuts = np.flatnonzero(np.diff(numbers)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(numbers)]):
                if held and number != numbers[a]:
                    yield from write(number, held)
                    held = []
                number = int(numbers[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield from write(number, held)

    packed = docs.select(bucket.alias("bucket"), place.alias("place"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    scattered = packed.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "place").select("bucket", "record")
    record = packed.schema["record"].dataType.simpleString()
    scattered.mapInArrow(shuffled, f"shard int, slot bigint, record {record}").write.partitionBy("shard").parquet(path)


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """What ``write_shuffled`` wrote for ``docs``: shard, slot and record."""
    record = T.StructType(docs.schema.fields)
    schema = T.StructType([T.StructField("slot", T.LongType()), T.StructField("record", record), T.StructField("shard", T.IntegerType())])
    return docs.sparkSession.read.schema(schema).parquet(path)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into ``SHARDS`` shards and report where each lies.

    Returns doc_id, size (UTF-8 bytes of the text and 16), text_crc32, law
    (``rows``: shard counts differ by one at most), shard, slot and grown_shard
    (null: adding a shard moves any record). Null texts count as empty;
    repeated rows are records of their own.
    """
    docs = read_documents(spark, folder)
    path = fresh_work_path(spark, "shards")
    write_shuffled(docs, path)
    text = F.coalesce("record.text", F.lit(""))
    return read_shards(docs, path).select(
        F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
