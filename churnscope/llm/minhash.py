"""MinHash fingerprints of texts and near-duplicate groups.

A text is the set of its five-word shingles (A-Z lower-cased, words end at
ASCII white space; a shorter text is one shingle, a text without words has
none). Each shingle is hashed once to 64 bits; every permutation is a
universal hash ``a * x + b`` of that number, and the fingerprint keeps the
upper 32 bits of each permutation's minimum. The share of equal minima
estimates the Jaccard similarity of two shingle sets. All hashing is numpy
arithmetic over many texts at once; a task holds one slice of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.documents import text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 minima: a pair of similarity 0.8 shares a band in 99.99 %.
BANDS, BAND_ROWS = 25, 5
PERMUTATIONS = BANDS * BAND_ROWS
#: Texts of a bucket that are all compared with each other; a larger bucket is
#: split by more minima, up to the next of these numbers.
BLOCK = 64
SPLITS = (BAND_ROWS, 6, 7, 8, 10, 12, 15, 20, 30, 50, PERMUTATIONS)
#: Estimate from which a pair of a block is verified: four standard deviations
#: below ``SIMILARITY``.
LIKELY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / PERMUTATIONS) ** 0.5

_random = np.random.default_rng(20240611)
_BYTE_VALUE = _random.integers(0, 1 << 64, 256, np.uint64)
_MULTIPLIER = _random.integers(0, 1 << 64, PERMUTATIONS, np.uint64) | np.uint64(1)
_OFFSET = _random.integers(0, 1 << 64, PERMUTATIONS, np.uint64)
_BASE, _WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all 64."""
    x = (x ^ (x >> np.uint64(32))) * _BASE
    return (x ^ (x >> np.uint64(29))) * _WORD_BASE


def shingle_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles, and how many each text has."""
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # Bytes before the first word are spaces and count for nothing.
    since = np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    in_word = np.arange(len(data)) - since
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _BASE))
    values = np.where(space, np.uint64(0), _BYTE_VALUE[data] * powers[np.minimum(in_word, len(powers) - 1)])
    words = _mixed(np.add.reduceat(values, starts))

    text_of = np.searchsorted(text_ends, starts, side="right")
    per_text = np.bincount(text_of, minlength=len(texts))
    left = np.cumsum(per_text)[text_of] - np.arange(len(words))  # words from here to the text's end
    sums = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(np.cumprod(np.full(SHINGLE_WORDS, _WORD_BASE))):
        part = words[i:] * factor
        sums[: len(part)] += np.where(left[: len(part)] > i, part, np.uint64(0))
    first = left == per_text[text_of]
    kept = (left >= SHINGLE_WORDS) | first
    return _mixed(sums[kept]), np.bincount(text_of[kept], minlength=len(texts))


def signatures(texts: list[bytes]) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 32-bit minima per text; all ones for a
    text without words."""
    hashes, counts = shingle_hashes(texts)
    found = np.full((len(texts), PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        for k in range(PERMUTATIONS):
            minima = np.minimum.reduceat(hashes * _MULTIPLIER[k] + _OFFSET[k], starts)
            found[filled, k] = minima >> np.uint64(32)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two sets of rows."""
    return (a == b).mean(axis=1)


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return [t or b"" for t in batch.column(column).to_pylist()]


def revision_likeness(revisions: DataFrame) -> DataFrame:
    """How near each text's fingerprint is to those of two other texts.

    ``revisions`` has doc_id, text, edited (the text after an edit) and next
    (another text to tell it from). Null texts count as empty. Returns doc_id,
    n_chars, edited_sha256, fingerprint and edited_fingerprint (hex digits),
    near_edited and near_next (0 to 1).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            columns = [_texts(batch, c) for c in ("text", "edited", "next")]
            # A row's next text is mostly the text of the row after it.
            place: dict[bytes, int] = {}
            rows = [np.array([place.setdefault(t, len(place)) for t in texts]) for texts in columns]
            found = signatures(list(place))
            own, edited, after = (found[r] for r in rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("n_chars"),
                    pa.array([hashlib.sha256(t).hexdigest() for t in columns[1]], pa.string()),
                    pa.array([r.astype(">u4").tobytes().hex() for r in own], pa.string()),
                    pa.array([r.astype(">u4").tobytes().hex() for r in edited], pa.string()),
                    pa.array(likeness(own, edited)),
                    pa.array(likeness(own, after)),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    rows = revisions.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
        *[F.col(c).cast("binary").alias(c) for c in ("text", "edited", "next")],
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def _candidates(signed: DataFrame) -> DataFrame:
    """Pairs (node, other) that may be similar, from each node's ``minima``.

    In each bucket of a band all texts are paired with one drawn by a hash. In a
    bucket of at most ``BLOCK`` texts, all likely pairs are added; a larger one is
    split by the minima that follow the band's, until its parts are small enough
    or all minima are equal. So the pairs grow with the texts, not their square.
    """
    node = signed.schema["node"].dataType.simpleString()

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                nodes = members.values.field("node")
                minima = np.frombuffer(b"".join(members.values.field("minima").to_pylist()), np.uint32).reshape(-1, PERMUTATIONS)
                near = [np.flatnonzero(likeness(minima[i + 1 :], minima[i]) >= LIKELY) + i + 1 for i in range(len(minima))]
                first = np.repeat(np.arange(len(near)), [len(n) for n in near])
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(first)), nodes.take(pa.array(np.concatenate(near)))], ["node", "other"])

    width = 4 * BAND_ROWS
    turned = f"concat(substring(minima, band * {width} + 1), substring(minima, 1, band * {width}))"
    rest = signed.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
    drawn_pairs, blocks = [], []
    for length in SPLITS:
        keyed = rest.select("node", "band", F.expr(f"xxhash64(substring({turned}, 1, {4 * length}))").alias("key"))
        drawn = keyed.groupBy("band", "key").agg(F.min_by("node", F.xxhash64("band", "node")).alias("other"), F.count(F.lit(1)).alias("n"))
        shared = keyed.join(drawn.where("n > 1"), ["band", "key"]).checkpoint()
        drawn_pairs.append(shared.where("node <> other").select("node", "other"))
        small = shared.where(F.col("n").between(3, BLOCK))  # a bucket of two is one pair
        blocks.append(small.groupBy("band", "key").agg(F.sort_array(F.collect_list("node")).alias("nodes")).select("nodes"))
        large = shared.where(F.col("n") > BLOCK)
        if large.isEmpty():
            break
        rest = large.select("node", "band").join(signed, "node")
    # Bands often hold the same block.
    members = reduce(DataFrame.union, blocks).distinct().select(F.xxhash64("nodes").alias("block"), F.explode("nodes").alias("node"))
    compared = members.join(signed, "node").groupBy("block").agg(F.collect_list(F.struct("node", "minima")).alias("members"))
    pairs = compared.select("members").mapInArrow(likely, f"node {node}, other {node}")
    return reduce(DataFrame.union, drawn_pairs, pairs).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id) of every document; group_id is the smallest doc_id
    of the texts linked to it, directly or over others.

    Texts are reduced to distinct ones first. Texts that share a band of their
    fingerprints are candidates; large buckets are split by further minima, so
    near copies meet also inside a large family of texts that share a passage
    (see ``_candidates``). A link needs a Jaccard similarity of
    ``SIMILARITY`` over the true shingle sets. Null texts count as empty;
    texts without words are grouped together. Rows without doc_id are left out.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            minima = [row.tobytes() for row in signatures(_texts(batch, "text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(minima, pa.binary())], ["node", "minima"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            left, right = _texts(batch, "text"), _texts(batch, "other_text")
            hashes, counts = shingle_hashes(left + right)
            sets = np.split(hashes, np.cumsum(counts)[:-1])
            near = [a == b or _jaccard(x, y) >= SIMILARITY for a, b, x, y in zip(left, right, sets, sets[len(left) :])]
            yield batch.select(["node", "other"]).filter(pa.array(near, pa.bool_()))

    texts = (
        docs.where("doc_id is not null")
        .select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        .groupBy(F.sha2("text", 256).alias("digest"))
        .agg(F.min("doc_id").alias("node"), F.min_by("text", "doc_id").alias("text"))
    )
    node = texts.schema["node"].dataType.simpleString()
    distinct = texts.select("node", "text")
    candidates = _candidates(distinct.mapInArrow(sign, f"node {node}, minima binary").checkpoint())
    with_texts = candidates.join(distinct, "node").join(
        distinct.select(F.col("node").alias("other"), F.col("text").alias("other_text")), "other"
    )
    links = with_texts.select("node", "other", "text", "other_text").mapInArrow(verified, f"node {node}, other {node}")
    groups = connected_components(links)
    members = docs.where("doc_id is not null").select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    return (
        members.join(texts.select("digest", "node"), "digest")
        .join(groups, "node", "left")
        .select("doc_id", F.coalesce("component", "node").alias("group_id"))
    )
