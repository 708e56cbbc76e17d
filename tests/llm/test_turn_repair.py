"""Conversation repair against an exhaustive search over edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from photonflow.llm import turn_repair


def cheapest(turns):
    """``(cost, audit, repaired)`` by trying all edits in the order of cost, then of their letters."""
    goal = re.compile(r"(s?(ua)+)?")
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and goal.fullmatch(roles):
            return cost, audit, lines
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))

        def go(extra, letter, step, role=None, text=""):
            new = roles + (role[:1] if role else "") if role is not None else roles
            if re.fullmatch(r"s?(ua)*u?", new):
                heapq.heappush(queue, (cost + extra, audit + letter, at + step, new, lines + ((f"{role}:{text}",) if role is not None else ())))

        for role in ("user", "assistant"):
            go(2, "I", 0, role)
        if at < len(turns):
            role, text, fault = turns[at]
            go(3, "D", 1)
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role[:1] in ("s", "u", "a"):
                    go(cut, "K", 1, role, text)
                for new in ("user", "assistant"):
                    go(2 + cut, "R", 1, new, text)


def expected(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        solid = text.strip(" \t\n\v\f\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    count = lambda f: sum(fault == f for *_, fault in turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"),
            count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, n):
    texts = ["Yes.", "No!", "And so", "", " \t", "Why?\n", "é", None]
    return [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.random()}.") for _ in range(n)]


@pytest.mark.parametrize("piece_bits", [turn_repair.PIECE_BITS, 1])
def test_cheapest_edits_match_a_search_over_all(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(turn_repair, "PIECE_BITS", piece_bits)
    rng = random.Random(4)
    convs = {i: made_up(rng, rng.randint(1, 13)) for i in range(150)} | {None: made_up(rng, 5)}
    rows = [(c, *r, "clash") for c, turns in convs.items() for r in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    got = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(turn_repair.repair_turns(df)).collect()}
    assert got == {c: expected(turns) for c, turns in convs.items()}


def test_pieces_compose_to_the_whole():
    codes = np.random.default_rng(1).integers(0, 9, 103).astype(np.uint8)
    whole, front, back = (turn_repair.passage(c) for c in (codes, codes[:46], codes[46:]))
    for behind in range(len(whole)):
        middle = back[behind, 0]
        assert front[middle, 0] == whole[behind, 0]
        assert [back[behind, 1 + front[middle, 1 + q]] for q in range(4)] == whole[behind, 1:].tolist()


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(turn_repair.repair_turns(df)).collect() == []
