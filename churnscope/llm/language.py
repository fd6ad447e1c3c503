"""Language identification: multinomial naive Bayes over character n-grams.

Every run of two and of three characters (lower-cased, white space made one
kind of blank) is hashed to one of ``BUCKETS`` features. Training sums feature
counts per language in Spark; the log-probability matrix (languages x buckets)
is broadcast, and numpy scores many texts at once by adding up the columns of
the features that occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.documents import read_documents, text_slices

BUCKETS = 1 << 16
SMOOTHING = 0.1
#: Text bytes scored at once; each character takes a row of scores.
SLICE_BYTES = 1 << 17
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SHIFT = np.uint32(16)


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature of each n-gram in a (characters, 2) array, and the first
    character of each text; the last entry closes the last text.

    Two blanks follow every text, so no n-gram that starts in one text
    reaches into the next.
    """
    parts = [" ".join((t or "").lower().split()) + "  " for t in texts]
    chars = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    two = chars[:-1] * _FACTORS[0] + chars[1:] * _FACTORS[1]
    three = two[:-1] + chars[2:] * _FACTORS[2]
    mixed = np.stack((two[:-1], three), axis=1)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * _FACTORS[1]) >> _SHIFT, np.concatenate(([0], np.cumsum([len(p) for p in parts])))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities (bucket, language) from the rows'
    ``text`` and ``lang``; the last row of the matrix is the log prior.

    All labelled rows count. Tasks return at most one count per language and
    bucket, so what reaches the driver depends on the number of languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text", SLICE_BYTES):
            grams, starts = _features(batch.column("text").to_pylist())
            for lang, a, b in zip(batch.column("lang").to_pylist(), starts[:-1], starts[1:]):
                counts = held.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                counts[:BUCKETS] += np.bincount(grams[a : b - 2].ravel(), minlength=BUCKETS)
                counts[BUCKETS] += 1
        for lang, counts in held.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["lang", "bucket", "n"]
            )

    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    found = rows.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs, row = np.unique(np.array(found.column("lang").to_pylist(), dtype=object), return_inverse=True)
    counts = np.zeros((BUCKETS + 1, len(langs)))
    counts[found.column("bucket").to_numpy(), row] = found.column("n").to_numpy()
    grams = counts[:BUCKETS] + SMOOTHING
    return list(langs), np.log(np.vstack((grams / grams.sum(axis=0), counts[BUCKETS:] / max(1, counts[BUCKETS].sum())))).astype(np.float32)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _posterior(texts: list[str | None], log_probability: np.ndarray) -> np.ndarray:
    """Probability of each language (column) for each text."""
    table, prior = log_probability[:-1], log_probability[-1]
    grams, starts = _features(texts)
    per_char = np.zeros((len(grams) + 2, len(prior)), np.float32)
    np.add(table[grams[:, 0]], table[grams[:, 1]], out=per_char[:-2])
    # From each text's start to before its two blanks; [::2] drops the blanks.
    cuts = np.stack((starts[:-1], starts[1:] - 2), axis=1).ravel()
    sums = np.add.reduceat(per_char, cuts, axis=0, dtype=np.float64)[::2]
    scores = sums * (cuts[1::2] > cuts[::2])[:, None] + prior
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def predict(docs: DataFrame, langs: list[str], log_probability: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, the posterior
    probability of the language. A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned."""
    model = docs.sparkSession.sparkContext.broadcast(log_probability)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            scores = _posterior(batch.column("text").to_pylist(), model.value)
            best = scores.argmax(axis=1)
            letters = batch.column("has_letter").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column("text" if c == "text" else f"keep_{i}") for i, c in enumerate(keep)],
                    pa.array([langs[i] if known else UNKNOWN for i, known in zip(best, letters)], pa.string()),
                    pa.array(np.where(letters, scores[np.arange(len(best)), best], 0.0), pa.float64()),
                ],
                [*[f"keep_{i}" for i in range(len(keep))], "lang_pred", "score"],
            )

    # Texts are most of the data: they go to the tasks' Python workers once.
    kept = [F.col(f"`{c}`").alias(f"keep_{i}") for i, c in enumerate(keep) if c != "text"]
    if not langs:
        return docs.select(*[F.col(f"`{c}`") for c in keep], F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*kept, "text", _has_letter().alias("has_letter"))
    types = ", ".join(f"keep_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    found = rows.mapInArrow(run, f"{types}, lang_pred string, score double")
    return found.select(*[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], "lang_pred", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that training leaves out, chosen
    by a checksum of the id. A row without an id is used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    Learns from two thirds of the labelled documents. Returns doc_id, held_out
    (not used for training), lang_pred (``und`` for a text that is null or has
    no letter) and score. Repeated rows each have a row in the result.
    """
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", held_out().alias("held_out"))
    langs, model = train(docs.where("not held_out"))
    return predict(docs, langs, model, ["doc_id", "held_out"])


def drop_unknown_language(docs: DataFrame) -> DataFrame:
    """The documents that are in some language, all columns kept: those whose
    text is null or has no letter go. The others get the predicted ``lang`` where
    they have none, unless no language was learned."""
    langs, model = train(docs.where(~held_out()))
    if not langs:
        return docs.where(_has_letter())
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    # Only a text without a letter has score 0; a learned label may itself be ``und``.
    found = predict(docs.select(others.alias("row"), "text"), langs, model, ["row", "text"]).where("score > 0")
    named = {"text": F.col("text"), "lang": F.coalesce("row.lang", "lang_pred")}
    return found.select(*[named.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
