"""Token ids of whole texts through ids of their distinct chunks.

A chunk is a run of white space with the run of other characters after it. The
split patterns of byte-level vocabularies never join what lies on both sides of
a chunk's start, so a text's ids are its chunks' ids one after another, and each
distinct chunk has to be encoded once only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain, islice

import numpy as np

# Unicode White_Space as a character class; Python's own \s has four controls more.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_PAIRS = ("  ", " \n", "\n ", "\n\n")
_RARE = "\0\t\x0b\x0c\r"
_RARE_WIDE = _RARE + "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))

EncodeChunks = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def _chunks(text: str) -> list[str]:
    """The chunks of a text. Where all blanks are single spaces and line feeds,
    cutting before them gives the chunks much faster than the pattern."""
    rare = _RARE if text.isascii() else _RARE_WIDE
    if any(pair in text for pair in _PAIRS) or any(blank in text for blank in rare):
        return _CHUNK.findall(text)
    cut = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return cut if cut[0] else cut[1:]


class _Codes(dict):
    """Numbers its keys in the order they are first asked for."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = code = len(self)
        return code


class ChunkEncoder:
    """Encodes texts, remembering the ids of about ``limit`` chunks.

    ``encode`` gets distinct chunks and returns all their ids and the number of
    ids per chunk. Beyond the limit the later half is forgotten, as frequent
    chunks are met early: results stay the same, and memory stays bounded.
    """

    def __init__(self, encode: EncodeChunks, limit: int = 600_000):
        self._encode = encode
        self._limit = limit
        self._codes = _Codes()
        self._ids = np.zeros(0, np.int32)
        self._counts = self._starts = np.zeros(0, np.int64)

    def _forget(self) -> None:
        half = self._limit // 2
        self._codes = _Codes(zip(islice(self._codes, half), range(half)))
        self._counts, self._starts = self._counts[:half].copy(), self._starts[:half].copy()
        self._ids = self._ids[: self._counts.sum()].copy()

    def _learn(self) -> None:
        new = list(islice(self._codes, len(self._counts), None))
        if new:
            ids, counts = self._encode(new)
            self._ids = np.concatenate((self._ids, ids.astype(np.int32)))
            self._counts = np.concatenate((self._counts, counts))
            self._starts = np.cumsum(self._counts) - self._counts

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids per text."""
        if len(self._codes) > self._limit:
            self._forget()
        code = self._codes.__getitem__
        rows = [list(map(code, _chunks(t))) for t in texts]
        self._learn()
        chunks = np.fromiter(chain.from_iterable(rows), np.int64, sum(map(len, rows)))
        counts = self._counts[chunks]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        # The i-th id of a chunk lies i places after the chunk's start.
        ids = self._ids[np.arange(total) + np.repeat(self._starts[chunks] - (ends - counts), counts)]
        upto = np.concatenate(([0], ends))
        borders = upto[np.cumsum([0, *map(len, rows)])]
        return ids.astype(np.int64), np.diff(borders)
