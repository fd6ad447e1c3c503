"""Personal data in texts: fixed patterns and a linear-chain random field.

Four patterns find the plain forms of e-mail addresses, IP addresses, payment
cards and phone numbers. A conditional random field adds forms they miss, such
as phone numbers without a country code. It labels the words of a text from
their shape (which characters, how many digits in which groups) and that of the
word before. The first word of an item has a label of its own, so neighbouring
items of one kind, as in a list of numbers, stay apart. The weights are trained from the small labelled table beside this module, and Viterbi decodes
many runs of words at once in numpy.

A word without a digit or an ``@`` is never personal data, so the field's chain
breaks there and only the runs between such words have to be decoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.documents import read_documents, text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, index of the kind, end

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
# Labels: an item's first word by kind, its further words by kind, no personal data.
_NO = 2 * len(KINDS)
_LABELS = _NO + 1
_FEATURES = 512


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, leftmost and without overlap per kind."""
    found: list[Span] = []
    last = 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _groups(shape: str) -> str:
    return "-".join(str(min(len(r), 20)) for r in re.findall(r"0+", shape)[:6])


@lru_cache(maxsize=1 << 15)
def _shape_features(shape: str, before: str) -> tuple[int, ...]:
    """Hashed features of a word whose digits are 0 and letters are a, after
    another whose digit groups are ``before``, with a line feed if the line ends
    there."""
    runs = re.findall(r"0+", shape)
    groups = _groups(shape)
    marks = "".join(sorted(set(shape) - {"0", "a"}))
    named = ["any", f"groups {groups}", f"first {len(runs[0]) if runs else 0}", f"last {len(runs[-1]) if runs else 0}"]
    named += [f"runs {min(len(runs), 5)}", f"digits {min(sum(map(len, runs)), 20)}", f"letters {min(shape.count('a'), 3)}"]
    named += [f"marks {marks}", *[f"has {c}" for c in marks], f"starts {shape[0]}", f"form {re.sub('a+', 'a', shape)[:24]}"]
    named += [f"{before} then {groups}", f"new line {before[:1] == '\n'}"]
    return tuple(int.from_bytes(hashlib.blake2b(n.encode(), digest_size=4).digest()) % _FEATURES for n in named)


def _shape(word: str) -> str:
    core = word.rstrip(".,;:!?").lstrip("\"'") or word
    return re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "0", core))[:64]


def _runs(text: str) -> list[list[re.Match]]:
    """Words with a digit or ``@``, grouped where only white space lies
    between."""
    runs: list[list[re.Match]] = []
    for m in _WORD.finditer(text):
        if runs and not text[runs[-1][-1].end() : m.start()].strip(" \t\n\r\x0b\x0c"):
            runs[-1].append(m)
        else:
            runs.append([m])
    return runs


def _words(text: str, run: list[re.Match]) -> list[str]:
    """The words of a run; a line feed leads those that begin a further line."""
    gaps = ["", *[text[a.end() : b.start()] for a, b in zip(run, run[1:])]]
    return ["\n" * ("\n" in gap or "\r" in gap) + m[0] for gap, m in zip(gaps, run)]


def _features(words: list[str]) -> list[tuple[int, ...]]:
    shapes = [_shape(w.lstrip("\n")) for w in words]
    before = ["", *[w[: w[0] == "\n"] + _groups(s) for w, s in zip(words[1:], shapes)]]
    return [_shape_features(s, b) for s, b in zip(shapes, before)]


class RandomField:
    """Weights of the features per label and of the steps between labels."""

    def __init__(self) -> None:
        self.emission = np.zeros((_FEATURES, _LABELS))
        self.step = np.zeros((_LABELS, _LABELS))

    def _scores(self, words: list[str]) -> np.ndarray:
        return np.array([self.emission[list(f)].sum(axis=0) for f in _features(words)])

    def train(self, runs: list[tuple[list[str], list[int]]], rounds: int = 400, rate: float = 0.2, penalty: float = 0.01) -> None:
        """Fit by gradient ascent on the penalised log-likelihood; forward and
        backward sums give each round's expected counts."""
        seen = [_features(words) for words, _ in runs]
        grown = [np.full_like(self.emission, 1e-8), np.full_like(self.step, 1e-8)]
        for _ in range(rounds):
            d_emission, d_step = -penalty * self.emission, -penalty * self.step
            for (words, labels), features in zip(runs, seen):
                score = np.array([self.emission[list(f)].sum(axis=0) for f in features])
                # The run stands between two words without personal data.
                forward, backward = [score[0] + self.step[_NO]], [self.step[:, _NO]]
                for t in range(1, len(words)):
                    forward.append(score[t] + np.logaddexp.reduce(forward[-1][:, None] + self.step, axis=0))
                for t in range(len(words) - 1, 0, -1):
                    backward.append(np.logaddexp.reduce(self.step + score[t] + backward[-1], axis=1))
                backward.reverse()
                total = np.logaddexp.reduce(forward[-1] + backward[-1])
                for t, label in enumerate(labels):
                    chance = np.exp(forward[t] + backward[t] - total)
                    gap = np.eye(_LABELS)[label] - chance
                    np.add.at(d_emission, list(features[t]), gap)
                    if t == 0:
                        d_step[_NO] += gap
                    else:
                        pair = np.exp(forward[t - 1][:, None] + self.step + score[t] + backward[t] - total)
                        d_step[labels[t - 1], label] += 1
                        d_step -= pair
                d_step[:, _NO] += np.eye(_LABELS)[labels[-1]] - np.exp(forward[-1] + backward[-1] - total)
            for weights, gradient, past in zip((self.emission, self.step), (d_emission, d_step), grown):
                past += gradient**2
                weights += rate * gradient / np.sqrt(past)

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each run (Viterbi), runs of like length together."""
        found: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        by_width: dict[int, list[int]] = {}
        for i, words in enumerate(runs):
            by_width.setdefault(1 << (len(words) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            score = np.zeros((len(members), width, _LABELS))
            score[:, :, :_NO] = -1e9  # places after a run's end hold no data
            for row, i in enumerate(members):
                score[row, : len(runs[i])] = self._scores(runs[i])
            best = score[:, 0] + self.step[_NO]
            came = np.zeros((len(members), width, _LABELS), np.int8)
            for t in range(1, width):
                paths = best[:, :, None] + self.step
                came[:, t] = paths.argmax(axis=1)
                best = paths.max(axis=1) + score[:, t]
            label = (best + self.step[:, _NO]).argmax(axis=1)
            labels = np.zeros((len(members), width), int)
            for t in range(width - 1, -1, -1):
                labels[:, t] = label
                label = came[np.arange(len(members)), t, label]
            for row, i in enumerate(members):
                found[i] = labels[row, : len(runs[i])]
        return found


def labelled_runs(table: str) -> list[tuple[list[str], list[int]]]:
    """Runs of words and their labels from lines that mark ``<kind text>`` and
    write a line feed as ``\\n``."""
    runs = []
    for line in filter(None, table.splitlines()):
        text, spans = "", []
        for part in re.split(r"(<\w+ [^>]*>)", line.replace("\\n", "\n")):
            marked = re.fullmatch(r"<(\w+) ([^>]*)>", part)
            if marked:
                spans.append((len(text), len(text) + len(marked[2]), KINDS.index(marked[1])))
            text += marked[2] if marked else part
        for run in _runs(text):
            labels = [next((k + len(KINDS) * (m.start() > a) for a, b, k in spans if a < m.end() and m.start() < b), _NO) for m in run]
            runs.append((_words(text, run), labels))
    return runs


@lru_cache(maxsize=1)
def trained_field() -> RandomField:
    """The field trained from the labelled table of this package."""
    field = RandomField()
    field.train(labelled_runs(files(__package__).joinpath("personal_data_examples.txt").read_text("utf-8")))
    return field


def _plausible(kind: int, text: str) -> bool:
    """A last check of what the field proposes, by its digits."""
    digits = _NOT_DIGIT.sub("", text)
    if kind == 0:
        return "@" in text[1:-1]
    if kind == 1:
        return re.fullmatch(r"[0-9]+([. ]+[0-9]+){3}([:/][0-9]+)?", text) is not None
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 7 <= len(digits) <= 15


def field_spans(texts: list[str], field: RandomField) -> list[list[Span]]:
    """Spans that the random field finds in each text."""
    runs = [(i, run) for i, text in enumerate(texts) for run in _runs(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, run), labels in zip(runs, field.decode([_words(texts[i], run) for i, run in runs])):
        kinds = np.where(labels == _NO, _NO, labels % len(KINDS))
        begins = (np.diff(kinds) != 0) | (labels[1:] < len(KINDS))
        for group in np.split(np.arange(len(run)), np.flatnonzero(begins) + 1):
            kind = int(kinds[group[0]])
            start, end = run[group[0]].start(), run[group[-1]].end()
            while start < end and not (texts[i][start].isalnum() or texts[i][start] in "(+"):
                start += 1
            while start < end and not texts[i][end - 1].isalnum():
                end -= 1
            if kind != _NO and _plausible(kind, texts[i][start:end]):
                found[i].append((start, kind, end))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text of ``docs``.

    Returns doc_id, n_email, n_ip, n_card, n_phone (pattern matches by kind),
    base_sha256 (digest of the pattern matches as kind:start:end, by start) and
    spans (those and what the random field adds beside them). Positions count
    code points; the end is exclusive. Null texts count as empty.
    """
    field = docs.sparkSession.sparkContext.broadcast(trained_field())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [pattern_spans(t) for t in texts]
            every = []
            for known, added in zip(base, field_spans(texts, field.value)):
                new = [s for s in added if not any(a < s[2] and s[0] < b for a, _, b in known)]
                every.append(sorted(known + new))
            counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in base], pa.int64()) for kind in range(len(KINDS))]
            digests = [hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(list(map(_listed, every)), pa.string())],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in all documents."""
    return find_personal_data(read_documents(spark, folder))
