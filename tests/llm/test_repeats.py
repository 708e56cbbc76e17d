"""Repeated byte strings against a brute-force search over small made-up texts."""

import hashlib
import random

import numpy as np

from photonflow.llm import repeats


def expected(rows, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            s = data[p: p + length]
            if s in seen:
                gone[p: p + length] = b"\1" * length
            seen.add(s)
        left = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(left).hexdigest())
    return out


def test_equal_strings_tells_middles_apart():
    rng = random.Random(3)
    head, tail = "h" * 40, "t" * 45
    parts = [head + f"{rng.randrange(60):015d}" + tail for _ in range(400)]
    text = np.frombuffer("".join(parts).encode(), np.uint8)
    classes = repeats.equal_strings(text, np.arange(400) * 100)
    assert len(set(zip(classes.tolist(), parts))) == len(set(parts)) == len(set(classes.tolist()))


def test_matches_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7)))
    passage = [" ".join(word() for _ in range(60)) for _ in range(4)]
    rows = []
    for i in range(120):
        text = " ".join(rng.choice([word(), word(), rng.choice(passage)[rng.randrange(80):]]) for _ in range(rng.randint(0, 12)))
        rows.append((i * 3, text))
    rows += [(1, None), (2, ""), (4, "x" * 500), (5, "xy" * 300), (7, "x" * 99), (8, "ab " * 200 + "c"), (1000, rows[30][1]), (1001, rows[30][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r[0]: tuple(r[1:5]) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_null_ids_keep_their_own_text(spark):
    rng = random.Random(8)
    text = lambda: "".join(rng.choices("abcdefgh ", k=300))
    shared, whole = text(), text()
    rows = [(7, whole), (7, whole), (7, text()), (None, shared), (None, text() + shared), (None, text() * 2), (None, text() + text())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 7):
        found = repeats.remove_repeats(docs.repartition(parts)).collect()
        removed = lambda doc, size: sorted(r["n_removed"] for r in found if r["doc_id"] == doc and r["n_bytes"] == size)
        assert len(found) == len(rows) and removed(7, 300) == [0, 0, 0]
        # One copy of the shared text goes, and the second half of the text that repeats itself.
        assert sum(removed(None, 300) + removed(None, 600)) == 600
        assert all(r["n_removed"] in (0, 300) for r in found)


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, doc string, key long")
    assert repeats.remove_repeats(docs).collect() == []
