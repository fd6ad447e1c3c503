"""Byte-level BPE encoding and decoding over a rank file.

The text is cut by a split pattern; each match is encoded by itself. It starts
as single bytes, and the neighbouring pair whose joined bytes have the lowest
rank is merged, the leftmost first, until no pair has a rank. A segment tree
over the byte positions holds the lowest (rank, position) of every range: its
root is the next merge, and a merge changes three leaves, each a walk of
logarithmic length to the root. The trees of many matches of like length are
the rows of one numpy array and take their merges together.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.chunks import ChunkEncoder
from churnscope.llm.documents import read_documents, text_slices

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NONE = np.int64(1 << 62)
#: Leaves of the trees that are merged together.
_LEAVES = 1 << 18


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class PairRanks:
    """Rank of the token that two neighbouring tokens join to, for arrays.

    An open-addressed hash table in numpy; ``of`` gives -1 for pairs that
    don't join to a token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            ranks[t[:i]] << 32 | ranks[t[i:]]: r
            for t, r in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self._bits = max(4, (4 * len(pairs)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, -1, np.int64)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slots = self._slot(keys)
        while len(keys):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]
            self._ranks[slots[free]] = values[free]
            lost = self._keys[slots] != keys  # the slot was taken, or another key came last
            keys, values, slots = keys[lost], values[lost], (slots[lost] + 1) & (len(self._keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slots = self._slot(keys)
        found = self._ranks[slots]
        held = self._keys[slots]
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self._keys) - 1)
            held = self._keys[slots[open_]]
            found[open_] = self._ranks[slots[open_]]
            open_ = open_[(held != keys[open_]) & (held != -1)]
        found[self._keys[slots] != keys] = -1
        return found


class ByteBpe:
    """Encoder and decoder for one rank file (a token in base64 and its rank
    per line)."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_lines.splitlines() if line)}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self._pairs = PairRanks(self.ranks)
        self._find = regex.compile(pattern).findall
        self.encode = ChunkEncoder(self._encode_chunks)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = [self._find(c) for c in chunks]
        places: dict[str, int] = {}
        order = np.array([places.setdefault(m, len(places)) for ms in matches for m in ms], np.int64)
        found = self.encode_matches([m.encode("utf-8", "surrogatepass") for m in places])
        counts = np.array([len(f) for f in found], np.int64)[order]
        per_chunk = np.array([len(ms) for ms in matches])
        ends = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(per_chunk)))]
        return np.concatenate([found[i] for i in order]), np.diff(ends)

    def encode_matches(self, matches: list[bytes]) -> list[np.ndarray]:
        """Ids of each match by itself; one that is a token has that id."""
        found: list[np.ndarray | None] = [np.array([self.ranks[m]]) if m in self.ranks else None for m in matches]
        by_width: dict[int, list[int]] = {}
        for i, m in enumerate(matches):
            if found[i] is None:
                by_width.setdefault(1 << (len(m) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, _LEAVES // width)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                for i, ids in zip(part, self._merge([matches[i] for i in part], width)):
                    found[i] = ids
        return found

    def _merge(self, matches: list[bytes], width: int) -> list[np.ndarray]:
        n = len(matches)
        lengths = np.array([len(m) for m in matches])
        used = np.arange(width) < lengths[:, None]
        ids = np.full((n, width + 2), -1, np.int64)  # by position; two columns more stand for "no neighbour"
        ids[:, :width][used] = self._byte_ids[np.frombuffer(b"".join(matches), np.uint8)]
        after = np.tile(np.arange(1, width + 3), (n, 1))
        after[np.arange(n), lengths - 1] = width
        before = np.tile(np.arange(-1, width + 1), (n, 1))

        def leaf(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
            """(rank, position) of the pair that starts at each position."""
            left, right = ids[rows, at], ids[rows, after[rows, at]]
            rank = np.full(len(rows), -1, np.int64)
            there = (left >= 0) & (right >= 0)
            rank[there] = self._pairs.of(left[there], right[there])
            return np.where(rank >= 0, rank * width + at, _NONE)

        tree = np.full((n, 2 * width), _NONE, np.int64)
        rows, at = np.nonzero(used)
        tree[rows, width + at] = leaf(rows, at)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])

        def update(rows: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = at + width
            tree[rows, node] = value
            while node[0] > 1:
                node = node // 2
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            follower = after[rows, gone]
            ids[rows, at], ids[rows, gone] = rank, -1
            after[rows, at], before[rows, follower] = follower, at
            update(rows, gone, _NONE)
            update(rows, at, leaf(rows, at))
            led = np.flatnonzero(before[rows, at] >= 0)
            if len(led):
                previous = before[rows, at][led]
                update(rows[led], previous, leaf(rows[led], previous))
            rows = rows[tree[rows, 1] < _NONE]
        ids = ids[:, :width]
        left = ids >= 0
        return np.split(ids[left], np.cumsum(left.sum(axis=1))[:-1])


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> ByteBpe:
    """One codec per Python worker, so its tables and chunk memory are reused."""
    return ByteBpe(rank_lines)


def _map_ids(docs: DataFrame, rank_file: str, columns: list[str], schema: str, digest) -> DataFrame:
    with open(rank_file, "rb") as f:
        lines = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value)
        for batch in text_slices(batches, "text"):
            ids, counts = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            each = np.split(ids, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], *digest(codec, each)], names)

    rows = docs.select(*columns, "text")
    types = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns)
    names = [part.split()[0] for part in f"{types}, {schema}".split(", ")]
    return rows.mapInArrow(run, f"{types}, {schema}")


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, source, token_ids) of every document; a null or empty text has
    an empty list."""

    def listed(codec: ByteBpe, each: list[np.ndarray]) -> list[pa.Array]:
        flat = pa.array(np.concatenate(each).astype(np.int32))
        ends = np.cumsum([0, *map(len, each)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), flat)]

    return _map_ids(docs, rank_file, ["doc_id", "source"], "token_ids array<int>", listed)


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded bytes: that of the
    UTF-8 text if the round trip is exact). Null texts count as empty. The rank
    file defaults to the multilingual one in the folder ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or default_rank_file()

    def digests(codec: ByteBpe, each: list[np.ndarray]) -> list[pa.Array]:
        return [
            pa.array([len(ids) for ids in each], pa.int64()),
            pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in each], pa.string()),
            pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in each], pa.string()),
        ]

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _map_ids(read_documents(spark, folder), rank_file, ["doc_id"], schema, digests)
