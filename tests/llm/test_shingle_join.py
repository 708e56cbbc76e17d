"""Similar documents against a comparison of all pairs of small made-up texts."""

import random
import re

import numpy as np

from photonflow.llm import shingle_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i: i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets = [(doc, shingles(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= 80 * len(s | t):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc: (len(s), find(doc)) for doc, s in sets}


def made_up(rng, families=40):
    word = lambda: "".join(rng.choices("abcdeÉ", k=rng.randint(1, 5)))
    notice = " ".join(word() for _ in range(30))
    rows = [None, "", " \n", "One two", "one TWO", "one two three four", "one two three four five"]
    for _ in range(families):
        words = [word() for _ in range(rng.choice([3, 8, 30, 90, 240, 300, 700]))] + rng.choice([[], [notice]])
        for _ in range(rng.randint(1, 6)):
            new = [w if rng.random() > rng.choice([0, 0.01, 0.02, 0.03]) else word() for w in words]
            rows.append(" ".join(new[: len(new) - rng.randint(0, len(new) // 8)]))
    rows += rng.choices(rows, k=10)
    rng.shuffle(rows)
    return list(enumerate(rows, 5))


def test_matches_all_pairs(spark):
    rows = made_up(random.Random(2))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in shingle_join.similar_documents(docs).collect()}
    assert got == expected(rows)


def test_large_clusters_are_compared_by_tiles(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", 600)
    monkeypatch.setattr(shingle_join, "_COMMON", 3)
    rows = made_up(random.Random(6), 25)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in shingle_join.similar_documents(docs).collect()} == expected(rows)


def test_groups_find_every_link():
    rng = np.random.default_rng(7)
    base = [np.arange(k * 1000, k * 1000 + rng.integers(5, 60)) for k in range(30)]
    sets = [np.sort(rng.choice(base[rng.integers(30)], 1000))[::3] for _ in range(300)]
    sets = [np.unique(s).astype(np.uint64) for s in sets]
    root = shingle_join.similar_sets(sets)
    label = list(range(len(sets)))
    for i, s in enumerate(sets):
        for j in range(i):
            shared = len(np.intersect1d(s, sets[j]))
            if 100 * shared >= 80 * (len(s) + len(sets[j]) - shared):
                label = [label[i] if x == label[j] else x for x in label]
    assert len(set(zip(label, root.tolist()))) == len(set(label)) == len(set(root.tolist()))


def test_repeated_rows_and_null_ids(spark):
    text = "a b c d e f g h"
    rows = [(3, text), (3, text), (3, "x"), (None, text), (None, "y y"), (None, None), (9, text.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in shingle_join.similar_documents(docs).collect()), key=str)
    assert got == sorted([(3, 4, 3), (3, 4, 3), (3, 1, 3), (None, 4, 3), (None, 1, None), (None, 0, None), (9, 4, 3)], key=str)
    assert shingle_join.similar_documents(docs.limit(0)).collect() == []
