"""Repair of broken conversations with the cheapest edits, by precomputed blocks of turns.

A repaired conversation is empty or holds an optional system turn, then user and assistant turns in
alternation, ending with an assistant turn. What the rest of a conversation costs depends only on the
last role written, so it is a vector of four costs. Less their minimum, only a few such vectors exist.
How a block of turns leads from the vector behind it to the vector before it is looked up in a table
computed once. Blocks compose, so the pieces of a very long conversation are worked on apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from photonflow.session import materialize

INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
WHITE_SPACE = " \t\n\v\f\r"
#: Turns that one table look-up covers.
BLOCK = 4
#: Turns of one conversation that a task works on at a time, as a power of two.
PIECE_BITS = 11

# The last role written: none yet, system, user or assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The one role that may be inserted or assigned after each.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_INITIALS = " sua"
#: A turn is coded 0 if it must go, else 1 + 2 * role + truncated, with role 0 for any unknown one.
_CODES = 9
#: Costs behind the last turn: what must still be inserted after each role.
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)


def _options(code: int, last: int, after: tuple) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost with all that follows, role written last)`` for each way to treat a turn."""
    yield "D", DELETE_COST + after[last], last
    if code:
        role, truncated = divmod(code - 1, 2)
        if role == _NEXT[last] or (role == _SYSTEM and last == _NONE):
            yield "K", truncated * TRUNCATED_COST + after[role], role
        yield "R", REROLE_COST + truncated * TRUNCATED_COST + after[_NEXT[last]], _NEXT[last]


def _costs_before(code: int, after: tuple) -> tuple:
    costs = [min(cost for _, cost, _ in _options(code, last, after)) for last in range(4)]
    for _ in range(2):
        costs = [min(c, INSERT_COST + costs[_NEXT[last]]) for last, c in enumerate(costs)]
    return tuple(costs)


def _edit(code: int, last: int, after: tuple) -> tuple[str, str, int]:
    """The cheapest edits up to and with one turn, the least in ASCII order among equals.

    Returns the edits, the initials of the roles they write and the role written last.
    """
    before, edits, roles = _costs_before(code, after), "", ""
    while True:
        ways = {edit: written for edit, cost, written in _options(code, last, after) if cost == before[last]}
        if INSERT_COST + before[_NEXT[last]] == before[last]:
            ways["I"] = _NEXT[last]
        edit = min(ways)
        last = ways[edit]
        edits += edit
        roles += "" if edit == "D" else _INITIALS[last]
        if edit != "I":
            return edits, roles, last


class _Tables:
    """Transitions between normalised cost vectors, for single turns and for blocks of them."""

    def __init__(self):
        number, vectors, before = {_END: 0}, [_END], []
        for after in vectors:
            row = []
            for code in range(_CODES):
                costs = _costs_before(code, after)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in number:
                    number[costs] = len(vectors)
                    vectors.append(costs)
                row.append(number[costs])
            before.append(row)
        #: ``edits[vector behind][code][last role]``
        self.edits = [[[_edit(code, last, v) for last in range(4)] for code in range(_CODES)] for v in vectors]
        self.turn = np.array(before)
        self.turn_exit = np.array([[[e[2] for e in by_role] for by_role in by_code] for by_code in self.edits])
        # Blocks grow at the front. The first turn of a block is the highest digit of its number.
        self.block, self.block_exit = self.turn, self.turn_exit
        for _ in range(BLOCK - 1):
            front_exit = self.turn_exit[self.block]
            whole = np.take_along_axis(self.block_exit[:, :, None, :], front_exit, axis=3)
            self.block_exit = whole.transpose(0, 2, 1, 3).reshape(len(vectors), -1, 4)
            self.block = self.turn[self.block].transpose(0, 2, 1).reshape(len(vectors), -1)


_tables = cache(_Tables)
_DIGITS = _CODES ** np.arange(BLOCK - 1, -1, -1)


def _blocks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The turns that precede the first whole block, and the numbers of the blocks."""
    head = len(codes) % BLOCK
    return codes[:head], codes[head:].reshape(-1, BLOCK) @ _DIGITS


def passage(codes: np.ndarray) -> np.ndarray:
    """What a piece of a conversation does, for each cost vector behind it.

    Row ``v`` holds the vector before the piece, then the role written last for each role that may
    precede the piece.
    """
    t = _tables()
    now, leave = np.arange(len(t.turn)), np.tile(np.arange(4), (len(t.turn), 1))
    head, blocks = _blocks(codes)
    for numbers, before, exits in ((blocks, t.block, t.block_exit), (head, t.turn, t.turn_exit)):
        for number in numbers[::-1]:
            leave = np.take_along_axis(leave, exits[now, number], axis=1)
            now = before[now, number]
    return np.column_stack([now, leave])


def trace(codes: np.ndarray, behind: int, last: int) -> Iterator[tuple[str, str]]:
    """The edits and the initials of the roles they write, for each turn of a piece.

    ``behind`` is the number of the cost vector behind the piece and ``last`` the role before it. The
    vectors between blocks are looked up from the end. Then each block in turn is expanded backward
    to the vectors between its turns, by which ties are settled from the front.
    """
    t = _tables()
    head, blocks = _blocks(codes)
    vectors = [behind]
    for number in blocks[::-1]:
        vectors.append(t.block[vectors[-1], number])
    cuts = range(len(head), len(codes), BLOCK)
    parts = [head, *(codes[c: c + BLOCK] for c in cuts)]
    for part, after in zip(parts, reversed(vectors)):
        inner = [after]
        for code in part[:0:-1]:
            inner.append(t.turn[inner[-1], code])
        for code, vector in zip(part, reversed(inner)):
            edits, roles, last = t.edits[vector][code][last]
            yield edits, roles


def _closing(last: int) -> tuple[str, str]:
    """What is inserted behind the last turn."""
    return {_SYSTEM: ("II", "ua"), _USER: ("I", "a")}.get(last, ("", ""))


def _map_rows(df: DataFrame, fn, *fields: tuple[str, pa.DataType]) -> DataFrame:
    """Apply ``fn`` to the values of each row; it returns a tuple with a value for each of ``fields``."""
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = zip(*(fn(*row) for row in zip(*(c.to_pylist() for c in batch.columns))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def _passage_row(conv_id, piece, codes):
    return conv_id, piece, passage(np.frombuffer(codes, np.uint8)).astype(np.uint8).tobytes()


def _link_pieces(conv_id, pieces):
    """For each piece of a conversation, the vector behind it and the role before it."""
    tables = [np.frombuffer(p["does"], np.uint8).reshape(-1, 5) for p in pieces]
    behind = [0]
    for does in tables[:0:-1]:
        behind.append(int(does[behind[-1], 0]))
    behind.reverse()
    last, out = _NONE, []
    for p, does, v in zip(pieces, tables, behind):
        out.append({"piece": p["piece"], "behind": v, "last": last, "final": p is pieces[-1]})
        last = int(does[v, 1 + last])
    return conv_id, out


def _trace_row(places, codes, behind, last, final):
    found = list(trace(np.frombuffer(codes, np.uint8), behind, last))
    if final:
        written = "".join(roles for _, roles in found)
        before = _INITIALS.index(written[-1]) if written else last
        found[-1] = tuple(a + b for a, b in zip(found[-1], _closing(before)))
    return ([{"place": p, "edits": e, "roles": r} for p, (e, r) in zip(places, found)],)


_AT = pa.struct([("piece", pa.int64()), ("behind", pa.int64()), ("last", pa.int64()), ("final", pa.bool_())])
_EDITS = pa.struct([("place", pa.int64()), ("edits", pa.string()), ("roles", pa.string())])


def _codes() -> Column:
    role = F.substring("role", 1, 1)
    known = F.when(role == "s", _SYSTEM).when(role == "u", _USER).when(role == "a", _ASSISTANT).otherwise(0)
    return F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(
        1 + 2 * known + F.when(F.col("fault") == "truncated", 1).otherwise(0))


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``(conv_id, place, turn, role, text, fault, edits, roles)`` for every turn.

    ``fault`` is the turn's first of ``blank`` (white space only), ``duplicate`` (role and text occurred
    before in the conversation) and ``truncated`` (no final ``.``, ``!`` or ``?``), or null. ``edits``
    are the cheapest that make the conversation alternate: K keeps the turn, R gives it another role, D
    deletes it and I inserts a turn without text before it, or behind the last one. ``roles`` are the
    initials of the turns that the edits write. Blank and duplicate turns are always deleted.

    ``place`` follows the order of turns: by number, those without one first, then by role and text. A
    null role or text counts as one space. Rows with a null conversation id are one conversation.
    Repeated rows are duplicates. Other columns are ignored.
    """
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    given = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                         space(role_col).alias("role"), space(text_col).alias("text"))
    order = ["conv_id", "turn", "role"]
    rows = given.repartitionByRange(*order, F.substring("text", 1, 40)).sortWithinPartitions(*order, "text")
    rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()), "turns")

    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    solid = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(solid == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.substring(solid, -1, 1).isin(".", "!", "?"), "truncated")
    )
    judged = rows.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    judged = materialize(judged.select(*rows.columns, fault.alias("fault")), "judged-turns")

    pieces = (
        judged.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct("place", _codes().alias("code")))).alias("turns"))
        .select("conv_id", "piece", F.col("turns.place").alias("places"),
                F.unhex(F.concat_ws("", F.transform("turns.code", lambda c: F.concat(F.lit("0"), c)))).alias("codes"))
    )
    conv, binary = ("conv_id", pa.int64()), pa.binary()
    does = _map_rows(pieces.select("conv_id", "piece", "codes"), _passage_row, conv, ("piece", pa.int64()), ("does", binary))
    linked = does.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "does"))).alias("pieces"))
    linked = _map_rows(linked, _link_pieces, conv, ("at", pa.list_(_AT)))
    linked = linked.select(F.inline("at"), F.col("conv_id").alias("of"))
    traced = pieces.join(linked, (pieces["piece"] == linked["piece"]) & pieces["conv_id"].eqNullSafe(linked["of"]))
    traced = _map_rows(traced.select("places", "codes", "behind", "last", "final"), _trace_row, ("turns", pa.list_(_EDITS)))
    return judged.join(traced.select(F.inline("turns")), "place").select(
        "conv_id", "place", "turn", "role", "text", "fault", "edits", "roles")


_ROLES = {"u": "user", "a": "assistant"}


class _Summary:
    """Running figures of one conversation, fed turn by turn in order."""

    def __init__(self, conv_id):
        self.conv_id, self.audit, self.written, self.digest = conv_id, [], 0, hashlib.sha256()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.numbers, self.least, self.turn, self.initial, self.illegal, self.cost = 0, None, None, None, 0, 0

    def add(self, turn, role, text, fault, edits, roles):
        if turn is not None and turn != self.turn:
            self.numbers += 1
            self.least = turn if self.least is None else self.least
            self.turn = turn
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.audit.append(edits)
        roles = iter(roles)
        for edit in edits:
            self.cost += {"D": DELETE_COST, "I": INSERT_COST, "R": REROLE_COST, "K": 0}[edit]
            if edit == "D":
                continue
            new = next(roles)
            self.cost += TRUNCATED_COST * (edit != "I" and fault == "truncated")
            line = f"{role if edit == 'K' else _ROLES[new]}:{'' if edit == 'I' else text}"
            self.digest.update((("\n" if self.written else "") + line).encode())
            self.written += 1

    def row(self) -> tuple:
        gaps = self.turn - self.least + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


_SUMMARY = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                      ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    done.append(now.row())
                now = _Summary(conv_id)
            now.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _SUMMARY)], schema=_SUMMARY)
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(now.row(), _SUMMARY)], schema=_SUMMARY)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``: what was wrong, what the edits cost and a digest.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles cannot follow each
    other, ``audit`` holds all edits, and ``repaired_sha256`` digests the repaired ``role:text`` lines. A
    digest is sequential, so one task reads a conversation's turns, one batch at a time.
    """
    columns = ["conv_id", "turn", "role", "text", "fault", "edits", "roles"]
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(*columns)
    return ordered.mapInArrow(_summarize, from_arrow_schema(_SUMMARY))
