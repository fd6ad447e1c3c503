"""Token-id files in Simple-8b coding.

A file row is one block of whole documents in ascending doc_id order. Its ids
are cut into frames of ``FRAME`` ids; each frame is a run of 64-bit
little-endian words whose lowest four bits select how many ids of how many bits
the word packs, always as many as fit. Ids of more than 60 bits are escaped:
the selector stands alone and the id fills the next word. The word offset of
every frame is kept, so a reader can start at any frame, and encoding and
decoding work on all frames at once in numpy.

Blocks are stored in a Parquet dataset (columns part, block, doc_ids, lengths,
frames, words), so Spark's commit protocol guards them against lost tasks and
any storage that Spark knows can hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm.chunks import ChunkEncoder
from churnscope.llm.documents import read_documents, text_slices
from churnscope.session import fresh_work_path

FRAME = 256
END_ID = 0
#: Ids per word and bits per id, by selector; the last one is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64])
ESCAPE = len(COUNTS) - 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and frame offsets of unsigned 64-bit ids."""
    frames = -(-len(ids) // FRAME)
    # Zeros after a frame's end are packed along and cut off by the reader.
    padded = np.zeros((frames, FRAME + COUNTS.max()), np.uint64)
    inside = np.zeros(frames * FRAME, np.uint64)
    inside[: len(ids)] = ids
    padded[:, :FRAME] = inside.reshape(frames, FRAME)

    # The exponent of the next float is the number of bits (or one more: it fits as well).
    widths = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    selector = np.full((frames, FRAME), ESCAPE, np.uint8)
    widest, reach = widths[:, :FRAME].copy(), 1
    for s in range(ESCAPE - 1, -1, -1):
        for i in range(reach, COUNTS[s]):
            np.maximum(widest, widths[:, i : i + FRAME], out=widest)
        reach = COUNTS[s]
        selector[widest <= BITS[s]] = s

    # Walk all frames at once from word to word.
    starts, at, alive = [], np.zeros(frames, np.int64), np.arange(frames)
    while len(alive):
        starts.append(alive * FRAME + at[alive])
        at[alive] += COUNTS[selector[alive, at[alive]]]
        alive = alive[at[alive] < FRAME]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    chosen = selector.reshape(-1)[start]
    place = np.cumsum(1 + (chosen == ESCAPE)) - 1 - (chosen == ESCAPE)
    words = np.zeros(int(place[-1]) + 1 + int(chosen[-1] == ESCAPE) if len(start) else 0, np.uint64)
    flat, row = padded.reshape(-1), start // FRAME * padded.shape[1] + start % FRAME
    for s in range(ESCAPE):
        mine = np.flatnonzero(chosen == s)
        word = np.full(len(mine), s, np.uint64)
        for i in range(COUNTS[s]):
            word |= flat[row[mine] + i] << np.uint64(4 + i * BITS[s])
        words[place[mine]] = word
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[place[escaped]], words[place[escaped] + 1] = ESCAPE, flat[row[escaped]]
    return words, place[np.searchsorted(start, np.arange(frames) * FRAME)].astype(np.uint32)


def unpack(words: np.ndarray, frames: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids behind words and frame offsets."""
    selector = (words & np.uint64(15)).astype(np.int64)
    if (selector == ESCAPE).any():
        # What follows an escape is an id, not a word, so walk frame by frame.
        head, at, ends = np.zeros(len(words), bool), frames.astype(np.int64), np.append(frames[1:], len(words)).astype(np.int64)
        while len(at):
            head[at] = True
            at = at + 1 + (selector[at] == ESCAPE)
            at, ends = at[at < ends], ends[at < ends]
        where = np.flatnonzero(head)
    else:
        where = np.arange(len(words))
    selector = selector[where]
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    frame = np.searchsorted(frames, where, side="right") - 1
    first = before[np.searchsorted(where, frames)]
    inside = before - first[frame]
    ids = np.zeros(len(frames) * FRAME, np.uint64)
    for s in range(ESCAPE):
        mine = np.flatnonzero(selector == s)
        values, mask = words[where[mine]], np.uint64((1 << int(BITS[s])) - 1)
        for i in range(COUNTS[s]):
            kept = inside[mine] + i < FRAME
            ids[frame[mine][kept] * FRAME + inside[mine][kept] + i] = values[kept] >> np.uint64(4 + i * BITS[s]) & mask
    mine = np.flatnonzero(selector == ESCAPE)
    ids[frame[mine] * FRAME + inside[mine]] = words[np.minimum(where[mine] + 1, len(words) - 1)]
    return ids[:n]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder per Python worker, so its chunk memory is reused."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    # Byte-level tokens have one character per byte.
    width = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = len(token)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Chunks that start with white space can be encoded as one text: the
        # bytes the tokens cover tell where each chunk ends.
        joined = [i for i, c in enumerate(chunks) if c[0].isspace() and not c[-1].isspace()]
        alone = sorted(set(range(len(chunks))) - set(joined))
        text = "".join([chunks[i] for i in joined])
        first, *rest = tokenizer.encode_batch_fast([text, *[chunks[i] for i in alone]], add_special_tokens=False)
        ids = np.array(first.ids, np.int64)
        covered = np.cumsum(width[ids])
        ends = np.searchsorted(covered, np.cumsum([len(chunks[i].encode()) for i in joined]), side="left") + 1
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(chunks)
        for i, part in zip(joined, np.split(ids, ends[:-1])):
            found[i] = part
        for i, encoding in zip(alone, rest):
            found[i] = np.array(encoding.ids, np.int64)
        return np.concatenate(found), np.array([len(f) for f in found], np.int64)

    return ChunkEncoder(encode)


def write_ids(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every document and write its ids, closed by ``END_ID``, in
    ascending doc_id order. Null texts count as empty; rows without doc_id
    come first, and rows of one doc_id are ordered by their text."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(model.value), TaskContext.get().partitionId()
        for block, batch in enumerate(text_slices(batches, "text")):
            ids, counts = encode([t or "" for t in batch.column("text").to_pylist()])
            ids = np.insert(ids, np.cumsum(counts), END_ID)
            words, frames = pack(ids.astype(np.uint64))
            lengths = pa.array((counts + 1).tolist(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([block], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), lengths),
                    pa.array([frames.astype("<u4").tobytes()], pa.binary()),
                    pa.array([words.astype("<u8").tobytes()], pa.binary()),
                ],
                ["part", "block", "doc_ids", "lengths", "frames", "words"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"part int, block int, doc_ids array<{id_type}>, lengths array<bigint>, frames binary, words binary"
    ordered.mapInArrow(blocks, schema).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold per document: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32."""
    files = spark.read.parquet(path)
    size = F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")
    per_part = files.select("part", size.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    # One row per file part: few enough for one window.
    part_start = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = per_part.select("part", part_start.alias("part_start"))
    block_start = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sized = files.select("part", "block", size.alias("n")).withColumn("block_start", block_start).join(starts, "part")
    begins = sized.select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                frames, words = np.frombuffer(row["frames"], "<u4"), np.frombuffer(row["words"], "<u8")
                ids = unpack(words, frames, int(ends[-1])).astype("<u4")
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - lengths, ends)]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()),
                        pa.array([row["block"]] * n, pa.int32()),
                        pa.array(row["doc_ids"], batch.column("doc_ids").type.value_type),
                        pa.array(ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    found = files.mapInArrow(digest, f"part int, block int, doc_id {id_type}, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(begins, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def written_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of every document to files and report what the files
    hold: doc_id, start, n_tokens (with the end id) and ids_crc32. The
    tokenizer defaults to the byte-level one in the folder ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_work_path(spark, "token-ids")
    write_ids(read_documents(spark, folder), tokenizer_file, path)
    return read_ids(spark, path)
