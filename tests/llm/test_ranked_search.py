"""Ranked search against a plain scan of small made-up documents."""

import math
import random
import re
from collections import Counter

import numpy as np

from photonflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top=20):
    held = {d: Counter(split(t)) for d, t in docs if split(t)}
    n, words = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = {}
    for item, text in items:
        scored = []
        for d, c in held.items():
            m = 100 - 25 + (25 * c.total() * n) // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in split(text) if t in c)
            if score > 0:
                scored.append((-score, d))
        for rank, (score, d) in enumerate(sorted(scored)[:top], 1):
            out[item, rank] = (d, -score)
    return out


def made_up(rng, n):
    vocabulary = ["".join(rng.choices("abcÉ1", k=rng.randint(1, 4))) for _ in range(150)]
    text = lambda size: "".join(rng.choice(vocabulary[: rng.choice([9, 150])]) + rng.choice([" ", ", ", "\n", "_", "-"]) for _ in range(size))
    docs = [(i * 2, text(rng.choice([0, 1, 5, 40, 200]))) for i in range(n)]
    docs += [(10001 + i, docs[i][1].upper()) for i in range(40)] + [(1, None), (3, ""), (5, "?! --"), (7, "rare")]
    items = [(i, text(rng.choice([1, 10, 30]))) for i in range(25)] + [(90, None), (91, "..."), (92, "unknown words"), (93, "rare Rare")]
    return docs, items


def test_matches_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE_DOCS", 150)
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", 8)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 100)
    docs, items = made_up(random.Random(3), 400)
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int").repartition(4)
    i = spark.createDataFrame([(*r, 1) for r in items + items[:5]], "item_id long, text string, doc_id int")
    rows = ranked_search.search(d, i).collect()
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows}
    assert len(got) == len(rows) and got == expected(docs, items)


def test_bounds_leave_out_subtrees_but_no_result():
    """Documents of few topics: most leaves must stay unopened, and the best scores must be found."""
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 9000, 400)
    rows = [np.unique(rng.integers(0, 20, 30)) + 20 * (i % 20) for i in range(2000)]
    values = [rng.integers(1, 10**5, len(r)) for r in rows]
    tree = ranked_search.BallTree(rows, values, weights)
    opened = []
    cells = tree._cells
    tree._cells = lambda docs: opened.append(1) or cells(docs)
    for topic in range(20):
        wanted = 20 * topic + np.arange(6)
        times = rng.integers(1, 4, 6)
        factor = np.bincount(wanted, times * weights[wanted], 400).astype(int)
        scores = sorted(((int(v @ factor[r]), -i) for i, (r, v) in enumerate(zip(rows, values))), reverse=True)[:20]
        assert sorted(tree.search(wanted, times, np.arange(2000), 20), reverse=True) == scores
    leaves = sum(not c for c in tree.children)
    assert len(opened) < 20 * leaves / 2


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one three"), (5, "four"), (6, "five")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one"), (2, "one three")], "item_id long, text string")
    assert sorted((r["item_id"] or 0, r["doc_id"]) for r in ranked_search.search(docs, items).collect()) == [(0, 4), (2, 4)]
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
