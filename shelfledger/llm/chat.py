"""Chat formatting in windows that fit a token budget.

A conversation is cut at turns into windows. Each window starts with the conversation's system
turn, repeats a few earlier turns for context and adds new turns while the running sum of their
tokens stays within the budget. Only new assistant turns are targets: repeated ones lie outside
the loss mask, so every target is learnt once. A turn longer than the budget gets a window of
its own, whole.

Rows are sorted by conversation and turn and streamed, so memory holds one window at a time,
however long a conversation is.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.llm.token_counts import token_counter

BUDGET = 1024
#: Turns repeated at most at the start of the next window, and their share of the budget.
HISTORY_TURNS = 2
HISTORY_SHARE = 0.25

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates and tokenizers treat as control marks.
CONTROL = r"([<\[])({})(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
_ESCAPE = re.compile(CONTROL.format(r"\\*"))
_UNESCAPE = re.compile(CONTROL.format(r"\\+"))
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

WINDOWS = ("conv_id long, window long, n_repeated int, n_tokens long, text string, "
           "loss array<struct<`start`: int, `end`: int>>")


def escape(text: str) -> str:
    """Adds a backslash inside every control string, also inside those that have some."""
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


class Turn:
    def __init__(self, role: str, text: str, count: Callable[[str], int]):
        self.role = role
        self.head = f"{TURN_START}{_escape_role(role)}\n"
        self.body = escape(text)
        self.tokens = count(self.head + self.body + TURN_END)


class Window:
    """The turns repeated for context and the new ones."""

    def __init__(self, repeated: list[Turn]):
        self.repeated, self.new = repeated, []
        self.tokens = sum(t.tokens for t in repeated)

    def add(self, turn: Turn) -> None:
        self.new.append(turn)
        self.tokens += turn.tokens

    def row(self, conv_id: int | None, number: int) -> dict:
        text, loss = "", []
        parts, at = [], 0
        for i, turn in enumerate([*self.repeated, *self.new]):
            at += len(turn.head)
            if i >= len(self.repeated) and turn.role == "assistant":
                loss.append({"start": at, "end": at + len(turn.body)})
            at += len(turn.body) + len(TURN_END)
            parts += turn.head, turn.body, TURN_END
        text = "".join(parts)
        return {"conv_id": conv_id, "window": number, "n_repeated": len(self.repeated),
                "n_tokens": self.tokens, "text": text, "loss": loss}


def _next_context(system: Turn | None, last: Window, turn: Turn, budget: int) -> list[Turn]:
    """The system turn and as many of the latest turns as fit beside the next one."""
    before = [t for t in [*last.repeated, *last.new] if t is not system][-HISTORY_TURNS:]
    room = min(budget * HISTORY_SHARE, budget - turn.tokens - (system.tokens if system else 0))
    sums = accumulate(t.tokens for t in reversed(before))
    fitting = sum(1 for s in sums if s <= room)
    return ([system] if system else []) + before[len(before) - fitting:]


def conversation_windows(turns: Iterator[tuple[int | None, str, str]], count: Callable[[str], int],
                         budget: int) -> Iterator[dict]:
    """Window rows from (conv_id, role, text) rows sorted by conversation and turn."""
    current, window, number, system = object(), None, 0, None
    for conv_id, role, text in turns:
        turn = Turn(role, text, count)
        if conv_id != current:
            if window:
                yield window.row(current, number)
            current, number, system = conv_id, 0, turn if role == "system" else None
            window = Window([])
        elif window.tokens + turn.tokens > budget:
            yield window.row(current, number)
            number += 1
            window = Window(_next_context(system, window, turn, budget))
        window.add(turn)
    if window:
        yield window.row(current, number)


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    part: list[dict] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_pylist(part, schema)
            part = []
    if part:
        yield pa.RecordBatch.from_pylist(part, schema)


def format_conversations(turns: DataFrame, tokenizer: str | None = None, budget: int = BUDGET) -> DataFrame:
    """Windows of conversations from rows (conv_id, turn, role, text).

    Returns conv_id, window (from 0), n_repeated (leading turns that earlier windows have),
    n_tokens, text and ``loss``, the character ranges to learn. Null roles and texts count as
    empty; rows with the same turn number are ordered by role and text; rows without conv_id
    form one conversation. ``tokenizer`` is a byte-level vocabulary file, by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("n_repeated", pa.int32()),
                        ("n_tokens", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i.as_py(), role.as_py() or "", text.as_py() or "")
                for batch in batches for i, role, text in zip(*batch.columns))
        yield from _batches(conversation_windows(rows, token_counter(path).count, budget), schema)

    return (turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(form, WINDOWS))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows: turns, digest of roles and texts, and
    length and digest of everything under the loss mask."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current, row = object(), None
        for batch in batches:
            for i, n_repeated, text, loss in zip(*batch.columns):
                conv_id, formatted = i.as_py(), text.as_py()
                if conv_id != current:
                    if row:
                        yield row | {"turns_sha256": turns.hexdigest(), "loss_sha256": learnt.hexdigest()}
                    current, turns, learnt = conv_id, hashlib.sha256(), hashlib.sha256()
                    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                row["formatted_chars"] += len(formatted)
                for role, body in _TURN.findall(formatted)[n_repeated.as_py():]:
                    turns.update(f"{_unescape_role(role)}\n{unescape(body)}\n".encode())
                    row["n_turns"] += 1
                for span in loss.as_py():
                    target = unescape(formatted[span["start"]:span["end"]])
                    learnt.update(target.encode())
                    row["loss_chars"] += len(target)
        if row:
            yield row | {"turns_sha256": turns.hexdigest(), "loss_sha256": learnt.hexdigest()}

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .select("conv_id", "n_repeated", "text", "loss")
            .mapInArrow(lambda batches: _batches(conversations(batches), schema),
                        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                        "formatted_chars long"))
