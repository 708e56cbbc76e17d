"""SimHash groups against a comparison of all pairs over small made-up texts."""

import random

import xxhash

from photonflow.llm import simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(rows):
    prints = {d: slow_fingerprint(t) for d, t in rows}
    group = {d: d for d in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], moved = group[b], True
    return {d: (f"{prints[d]:016x}", group[d]) for d in prints}


def made_up():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeÉ", k=4))
    rows = []
    for i in range(60):
        text = [word() for _ in range(rng.choice((1, 2, 3, 150)))]
        for _ in range(rng.choice((1, 1, 4))):
            rows.append((len(rows) * 7 % 1009, " ".join(text)))
            text = text[:-1] + [word()]
    return rows + [(2000, None), (2001, ""), (2002, " \n\t"), (2003, rows[5][1].upper()), (2004, rows[5][1].replace(" ", "\n"))]


def test_matches_all_pairs(spark):
    rows = made_up()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string").repartition(4)
    got = {r[0]: (r[1], r[2]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == expected(rows)
    kept = {r[0] for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == {c for _, c in got.values()}


def test_large_keys_are_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    rows = made_up()
    got = {r[0]: (r[1], r[2]) for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "other words here now")], "doc_id long, text string")
    assert sorted(map(str, (r[2] for r in simhash.near_duplicate_groups(docs).collect()))) == ["4", "4", "4", "None"]
    assert sorted(map(str, (r[0] for r in simhash.drop_near_duplicates(docs).collect()))) == ["4", "None", "None"]
    assert simhash.near_duplicate_groups(docs.where("false")).collect() == []
