"""Source mixing: targets against a plain water-filling loop, and what each source is served."""

import random

from photonflow.llm import mixing


def targets(sizes, weights=(5, 2, 1)):
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    out, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] <= level * weight[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def test_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "B", "é", "z", None]), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(6)
    got = mixing.mix_sources(docs).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + text.count("w")
    want = targets(sizes)
    assert len(got) == len(rows)
    for source, target in want.items():
        own = [r for r in got if r["source"] == source]
        assert {(r["source_size"], round(r["target"], 6)) for r in own} == {(sizes[source], round(target, 6))}
        assert abs(sum(r["taken"] for r in own) - target) <= 120
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mix_sources(docs).columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    mixed = mixing.take_mix(docs.withColumnRenamed("size", "copies"))
    assert mixed.columns == ["doc_id", "text", "source", "copies"]
    assert {(r["doc_id"], r["copies"]) for r in mixed.collect()} == {(r["doc_id"], r["copies"]) for r in got if r["copies"]}


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert {(r["doc_id"], r["taken"]) for r in mixing.mix_sources(docs).collect()} == {(1, 0), (2, 0)}
    assert mixing.mix_sources(docs.where("false")).collect() == []
