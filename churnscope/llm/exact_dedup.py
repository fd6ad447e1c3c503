"""Exact deduplication as a stateful stream.

Arriving texts are written once to a content store, with the digest of the
normalised text. A streaming aggregation over the store keeps one state entry
per digest, on disk and without expiry: the smallest document id seen, the
locator of its content (store file and row) and the number of arrivals. A
repeat that comes years later still finds its entry. Digests that were hit more
than once are then compared by their full bytes, so two texts count as equal
only if they are.

The store, the state and the emitted entries live in one work folder. A later
call with the same folder adds documents to what is there; an interrupted run
resumes from the stream's checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.documents import keep_rows, read_documents, row_key
from churnscope.session import checkpoint_root, disk_state_session, fresh_work_path

#: Size of the filter that keeps texts without a repeat out of the comparison:
#: at most this many numbers are broadcast, whatever the corpus size.
FILTER_SLOTS = 1 << 18


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space made one space; null is
    empty. Only runs that are not a single space already are replaced."""
    runs = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), runs, " ")


def _arrive(docs: DataFrame, store: str) -> None:
    content = docs.select(row_key().alias("key"), normalised().alias("content"))
    content.withColumn("digest", F.unhex(F.sha2(F.col("content").cast("binary"), 256))).write.mode("append").parquet(store)


def _update_state(spark: SparkSession, store: str, work_dir: str) -> DataFrame:
    """Stream the store's new rows through the keyed state; returns the latest
    entry of every digest: (digest, keeper, n)."""
    arrivals = disk_state_session(spark).readStream.schema(spark.read.parquet(store).schema).parquet(store)
    # Rows without an id give way to rows with one.
    identity = F.struct(
        F.col("key.id").isNull().alias("no_id"),
        F.col("key.id").alias("doc_id"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    state = arrivals.groupBy("digest").agg(F.min(identity).alias("keeper"), F.count(F.lit(1)).alias("n"))

    def emit(entries: DataFrame, epoch: int) -> None:
        # A replayed batch overwrites its own folder.
        entries.write.mode("overwrite").parquet(f"{work_dir}/entries/epoch={epoch}")

    emit(spark.createDataFrame([], state.schema), -1)  # a store without rows has no batch
    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(emit)
        .start()
    )
    query.awaitTermination()
    entries = spark.read.parquet(f"{work_dir}/entries")
    return entries.groupBy("digest").agg(F.max_by(F.struct("keeper", "n"), "epoch").alias("last")).select("digest", "last.*")


def duplicate_groups(docs: DataFrame, work_dir: str | None = None) -> DataFrame:
    """The group of every document, those of earlier calls with the same
    ``work_dir`` included.

    Returns key (the row key, with the id), keep_id, group_size, kept and
    digest. Of equal texts the row
    with the smallest doc_id is kept; if that row is repeated, one of the
    repeats is. Rows without doc_id are kept only if the whole group has none.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    work_dir = work_dir or fresh_work_path(spark, "exact-dedup")
    store = f"{work_dir}/content"
    _arrive(docs, store)
    entries = _update_state(spark, store, work_dir).checkpoint()
    rows = spark.read.parquet(store).select(
        "key", "digest", "content", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )

    slot = F.pmod(F.xxhash64("digest"), F.lit(FILTER_SLOTS))
    hits = entries.where("n > 1").select("digest")
    slots = hits.select(slot.alias("slot")).distinct()
    compared = rows.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").groupBy("digest", "content").agg(F.count(F.lit(1)).alias("n"))
    differing = compared.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest").checkpoint()

    identity = F.struct(F.col("key.id").isNull().alias("no_id"), F.col("key.id").alias("doc_id"), "file", "row")
    same = rows.drop("content").join(entries, "digest")
    if not differing.isEmpty():
        # Equal digests of different texts: these few groups go by their bytes.
        same = same.join(differing, "digest", "left_anti")
        apart = rows.join(differing, "digest")
        by_text = apart.groupBy("digest", "content").agg(F.min(identity).alias("keeper"), F.count(F.lit(1)).alias("n"))
        same = same.unionByName(apart.join(by_text, ["digest", "content"]).drop("content"))
    return same.select(
        "key",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        ((F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))).alias("kept"),
        "digest",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text of the ``documents`` table.

    Texts are equal when identical after each run of ASCII white space became
    one space; null counts as empty. Returns one row per document: doc_id,
    keep_id, group_size, kept and text_sha256 of the normalised text.
    """
    return duplicate_groups(read_documents(spark, folder)).select(
        F.col("key.id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The document that stays of each group of equal texts, all columns kept."""
    return keep_rows(docs, duplicate_groups(docs).where("kept"))
