"""From raw documents to token ids for training.

Five stages, each on all documents that the one before kept: documents in no
language go, of equal texts one stays, of near-equal texts one stays, sources are
mixed to their target weights, and the texts are encoded. Each stage's result is
written to the shared work folder and read again, so a lost executor repeats a
stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm import byte_bpe, exact_dedup, language, mixing, simhash
from churnscope.llm.documents import read_documents
from churnscope.session import fresh_work_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language, and name the language of those
    that come without one."""
    return language.drop_unknown_language(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources so that sources meet their weights, in the
    order of the mix within each file."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_rank_file())


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        path = fresh_work_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
