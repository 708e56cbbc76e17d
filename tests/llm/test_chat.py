"""Chat windows: an exact round trip over made-up conversations, and the budget."""

import hashlib
import random

from photonflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv),
                                                       key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))]
        turns = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        out[conv] = (len(own), hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def made_up(seed=4):
    rng = random.Random(seed)
    bits = ["hello", "###", "</turn>", "\\", "\\h", "\n", "\n</turn>\n", "### user", "é", "n", "e", "#", "####"]
    rows = []
    for conv in range(25):
        n = rng.choice((1, 2, 5, 40))
        for turn in range(n):
            role = "system" if turn == 0 and conv % 3 == 0 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, " ".join(rng.choices(bits, k=rng.choice((0, 1, 5, 60)))), "x"))
    rows += [(30, None, None, None, None), (30, 2, "assistant", None, None), (30, 2, "assistant", "same", None),
             (30, 2, "assistant", "same", None), (31, 0, "odd\nrole ###", "text", None), (32, 0, "user", "word " * 5000, None)]
    rng.shuffle(rows)
    return rows


def test_round_trip_and_budget(spark):
    rows = made_up()
    windows = chat.format_windows(spark.createDataFrame(rows, SCHEMA), budget=400, history=60).cache()
    got = {r[0]: tuple(r[1:5]) for r in chat.read_back(windows).collect()}
    assert got == expected(rows)
    found = windows.collect()
    for w in found:
        turns = chat.parse_turns(w["text"])
        assert w["tokens"] <= 400 or len(turns) - w["repeated"] == 1
        if w["conv_id"] % 3 == 0 and w["conv_id"] < 25:
            assert turns[0][0] == "system"
    assert any(w["repeated"] > 1 for w in found)


def test_windows_use_their_whole_budget():
    talk = [("user", 300), ("assistant", 100)]
    assert list(chat.cut_windows(talk * 2, 800, 60)) == [(0, 0, 4)]
    assert list(chat.cut_windows([("system", 50), *talk * 2], 850, 60)) == [(0, 0, 5)]
    # The answer that no longer fits takes the question along, and the last window is filled up backwards.
    assert list(chat.cut_windows(talk * 2, 750, 60)) == [(0, 0, 3), (1, 3, 4)]
    assert list(chat.cut_windows([("user", 100), ("assistant", 600), ("user", 900), ("assistant", 9)], 750, 60)) == [
        (0, 0, 2), (2, 2, 3), (3, 3, 4)]


def test_whole_conversations_and_answered_turns(spark):
    # These turns are made up for the test.
    talk = [(1, t, ("user", "assistant")[t % 2], "word " * 80, None) for t in range(4)]
    long = [(2, t, ("user", "assistant")[t % 2], "word " * 110, None) for t in range(9)]
    windows = chat.format_windows(spark.createDataFrame(talk + long, SCHEMA), budget=400, history=60).collect()
    assert [(w["first_turn"], w["repeated"]) for w in windows if w["conv_id"] == 1] == [(0, 0)]
    for w in windows:
        roles = [role for role, _ in chat.parse_turns(w["text"])]
        assert w["tokens"] <= 400
        assert roles[w["repeated"]] == "user" or roles[w["repeated"] - 1] == "user" and w["repeated"] > 0


def test_empty_table(spark):
    assert chat.read_back(chat.format_windows(spark.createDataFrame([], SCHEMA))).collect() == []


def test_escapes_are_reversible():
    for text in ("\\", "\\\\h", "###", "\\###", "</turn>", "<\\e/turn>", "#" * 7):
        assert chat.unescape(chat.escape(text)) == text
        assert "###" not in chat.escape(text) and "</turn>" not in chat.escape(text)
