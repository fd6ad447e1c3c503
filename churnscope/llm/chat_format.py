"""Formatting conversations with a chat template and locating each turn.

The template is a black box: a function from a list of turns to text. It is
rendered for successive prefixes of a conversation; what a rendering adds to the
one before is the new turn's span. Rendering the same prefix with two other
texts in its last place shows where the text begins inside the span, which gives
the loss mask. A template that changes what it wrote for earlier turns is
detected, because a rendering then doesn't start with the one before.

Prefixes begin with the conversation's first turn, so a conversation of many turns
is rendered as often and has to fit in memory. The default template writes every
turn by itself: for it, prefixes of the last ``WINDOW`` turns add the same, the work
grows with the number of turns, and memory holds one window.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]
WINDOW = 64
LOSS_ROLE = "assistant"

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings so that a text can't end or start a turn."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text) if "\\" in text else text


def marked_turns(turns: list[Turn]) -> str:
    """The default template: marks around every turn, control strings escaped."""
    return "".join([f"<|im_start|>{escape(role).replace('\n', '\\n')}\n{escape(text)}<|im_end|>\n" for role, text in turns])


def read_turn(formatted: str) -> Turn:
    """Role and text of one turn as ``marked_turns`` wrote it."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


@dataclass
class Located:
    """What a template wrote for one turn, and where the text lies in it."""

    formatted: str
    text_start: int
    text_end: int
    rewrites: bool


def _common(a: str, b: str) -> int:
    """Length of the common start of two texts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def locate_turns(turns: Iterator[Turn], template: Template = marked_turns) -> Iterator[Located]:
    """Render prefix after prefix and yield what each turn added."""
    alone = template is marked_turns
    seen: list[Turn] = []
    before = ""
    for role, text in turns:
        if alone and len(seen) == WINDOW:
            seen = seen[-1:]
            before = template(seen)
        now = template([*seen, (role, text)])
        rewrites = not now.startswith(before)
        start = _common(before, now) if rewrites else len(before)
        # Two texts that differ in their first character part where texts begin.
        one, other = template([*seen, (role, "a")]), template([*seen, (role, "b")])
        text_start = _common(one, other)
        text_end = len(now) - (len(one) - text_start - 1)
        yield Located(now[start:], text_start - start, text_end - start, rewrites)
        seen.append((role, text))
        before = now


def conversation_digests(conversations: DataFrame, template: Template = marked_turns, read: Callable[[str], Turn] = read_turn) -> DataFrame:
    """Format every conversation and digest what can be read back from it.

    ``conversations`` has conv_id, turn, role and text; a conversation's rows are
    taken by turn (without turn first; repeated turns by role and text, each counts),
    null roles and texts are empty, and rows without conv_id make one conversation. Returns conv_id,
    n_turns, turns_sha256 (role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (the assistant's texts, which the loss mask
    covers), formatted_chars and rewrites_history. Where the template rewrites
    history, turns can't be told apart, and the digests are null.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")])

    def digest(turns: Iterator[Turn]) -> dict:
        every, loss = hashlib.sha256(), hashlib.sha256()
        found = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "rewrites_history": False}
        for turn in locate_turns(turns, template):
            found["n_turns"] += 1
            found["formatted_chars"] += len(turn.formatted)
            found["rewrites_history"] |= turn.rewrites
            if not found["rewrites_history"]:
                role, text = read(turn.formatted)
                every.update(f"{role}\n{text}\n".encode())
                if role == LOSS_ROLE:
                    masked = unescape(turn.formatted[turn.text_start : turn.text_end])
                    found["loss_chars"] += len(masked)
                    loss.update(masked.encode())
        whole = not found["rewrites_history"]
        return found | {"turns_sha256": every.hexdigest() if whole else None, "loss_sha256": loss.hexdigest() if whole else None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for conv_id, turns in groupby(rows(batches), key=lambda r: r[0]):
            held.append({"conv_id": conv_id} | digest((role, text) for _, role, text in turns))
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = conversations.select("conv_id", "turn", *texts).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    fields = [("n_turns", "bigint"), ("turns_sha256", "string"), ("loss_chars", "bigint"), ("loss_sha256", "string"), ("formatted_chars", "bigint")]
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    id_type = conversations.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), *[(n, kinds[t]) for n, t in fields], ("rewrites_history", pa.bool_())])
    declared = ", ".join(f"{n} {t}" for n, t in fields)
    return ordered.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {id_type.simpleString()}, {declared}, rewrites_history boolean")
