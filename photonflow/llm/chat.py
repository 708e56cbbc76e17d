"""Chat training text: budgeted windows over conversations, with a mask for what the model learns."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photonflow.llm.totals import running_totals
from photonflow.session import materialize

BUDGET = 2048
HISTORY = 256
TARGET_ROLE = "assistant"
#: Turn numbers that share one task when running totals are taken.
TURNS_PER_BUCKET = 1_000
VOCABULARY = "byte_bpe_50k.tiktoken"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A turn reads "### role", its text and "</turn>", each on a line of its own. Inside a role or text a
#: backslash and a letter stand for the strings that could be mistaken for these marks.
_ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e"}
_TURN = re.compile(r"### ([^\n]*)\n(.*?)\n</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)
_PLAIN = {"\\": "\\", "h": "###", "e": "</turn>", "n": "\n"}


def escape(text: str) -> str:
    for mark, code in _ESCAPES.items():
        text = text.replace(mark, code)
    return text


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text starts and stops in it."""
    head = "### " + escape(role).replace("\n", "\\n") + "\n"
    body = escape(text)
    return f"{head}{body}\n</turn>\n", len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _counted(turns: DataFrame, tokenizer_path: str | None) -> DataFrame:
    """``turns`` with the number of tokens of each formatted turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            formatted = [format_turn(r, t)[0] for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            sizes = pa.array([len(tokenizer.encode_ordinary(f)) for f in formatted], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes], [*batch.schema.names, "tokens"])

    return turns.mapInArrow(run, "conv_id long, place long, role string, text string, tokens long")


def cut_windows(turns: Iterable[tuple[str, int]], budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """``(start, first, stop)`` for each window of a conversation, given each turn's role and tokens.

    A window holds the turns from ``start`` up to ``stop``, of which those before ``first`` repeat
    others. An opening system turn is part of every window, whether or not ``start`` reaches it.
    Only the sizes of the turns that fit one budget are held.
    """
    free, first, used = budget, 0, 0
    recent, total, stop = deque(), 0, 0
    for place, (role, tokens) in enumerate(turns):
        stop = place + 1
        if place == 0 and role == "system":
            free = budget - tokens
            continue
        if place > first and used + tokens > free:
            yield min(first, place - len(recent)), first, place
            first, used = place, tokens
            for t in reversed(recent):
                answered = role == TARGET_ROLE and used == tokens
                if used + t > free or (used + t - tokens > history and not answered):
                    break
                used += t
        else:
            used += tokens
        recent.append(tokens)
        total += tokens
        while recent and total > free:
            total -= recent.popleft()
    if stop:
        yield min(first, stop - len(recent)), first, stop


def _write(first: int, turns: list[dict]) -> tuple[int, str, list[dict], int]:
    """One window: its number of repeated turns, text, learned stretches and tokens."""
    text, size, learned = [], 0, []
    for t in turns:
        block, start, stop = format_turn(t["role"], t["text"])
        if t["place"] >= first and t["role"] == TARGET_ROLE:
            learned.append({"start": size + start, "stop": size + stop})
        text.append(block)
        size += len(block)
    return sum(t["place"] < first for t in turns), "".join(text), learned, sum(t["tokens"] for t in turns)


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                   tokenizer_path: str | None = None) -> DataFrame:
    """``(conv_id, first_turn, repeated, text, learned, tokens)``: conversations cut into windows.

    ``conversations`` has ``conv_id, turn, role, text``; turns are taken by number, nulls first, and
    then by role and text. Null roles and texts count as empty. A conversation of at most ``budget``
    tokens is one window. A longer one is cut between turns, each window taking turns until the next
    would exceed the budget. Every window begins with the conversation's opening system turn, if it has
    one, and with as many of the turns just before its own as fit. Room is kept for the last ``history``
    tokens of these, and for the turn that an assistant turn answers, whatever its length. Only a turn
    that does not fit beside the system turn exceeds the budget, in a window of its own. The first
    ``repeated`` turns of a window repeat others; ``learned`` lists the character ranges of the
    assistant texts among the rest, so that each is learned once. ``tokenizer_path`` is a rank file
    that every executor can read, by default one in the folder that ``TOKENIZER_DIR`` names.

    Cuts depend on each other, so one task takes a conversation's turn sizes in order; texts are dealt
    out by window.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("one"),
    )
    placed = running_totals(turns, ["conv_id"], F.floor(F.col("turn") / TURNS_PER_BUCKET), ["turn", "role", "text"], {"place": "one"})
    sized = materialize(_counted(placed.select("conv_id", "place", "role", "text"), tokenizer_path), "turns")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        found = ((conv, *w) for conv, own in groupby(rows, itemgetter(0)) for w in cut_windows((r[2:] for r in own), budget, history))
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some)], ["conv", "start", "first", "stop"])

    sizes = sized.select("conv_id", "place", "role", "tokens").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    cuts = sizes.mapInArrow(cut, "conv long, start long, first long, stop long")
    # The opening turn goes to every window, and stays there if it is a system turn.
    members = cuts.select("conv", "start", "first", F.explode(
        F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), F.sequence("start", F.col("stop") - 1)))).alias("at"))
    held = sized.join(members, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("place") == F.col("at")))
    held = held.where((F.col("place") >= F.col("start")) | (F.col("role") == "system"))
    windows = held.groupBy("conv_id", "first").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text", "tokens"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, first, own in zip(*(c.to_pylist() for c in batch.columns)):
                out.append({"conv_id": conv, "first_turn": first, **dict(zip(("repeated", "text", "learned", "tokens"), _write(first, own)))})
            yield pa.RecordBatch.from_pylist(out, schema=_WINDOW)

    return windows.mapInArrow(run, "conv_id long, first_turn long, repeated int, text string, "
                                   "learned array<struct<start: int, stop: int>>, tokens long")


_WINDOW = pa.schema([
    ("conv_id", pa.int64()), ("first_turn", pa.int64()), ("repeated", pa.int32()), ("text", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("tokens", pa.int64()),
])


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of the conversations that formatted windows hold, as a check that nothing was lost.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: turns are hashed as
    role, line break, text, line break, and the learned text is hashed end to end, both as they were
    before formatting. Windows are read in order, one at a time, whatever a conversation's length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None

        def result():
            turns, loss, n, chars, size = state
            return {"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": size}

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    if state is not None:
                        out.append(result())
                    conv, state = row["conv_id"], [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                for role, text in parse_turns(row["text"])[row["repeated"]:]:
                    state[0].update(f"{role}\n{text}\n".encode())
                    state[2] += 1
                for s in row["learned"]:
                    text = unescape(row["text"][s["start"]: s["stop"]])
                    state[1].update(text.encode())
                    state[3] += len(text)
                state[4] += len(row["text"])
            yield pa.RecordBatch.from_pylist(out, schema=_DIGEST)
        if state is not None:
            yield pa.RecordBatch.from_pylist([result()], schema=_DIGEST)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
