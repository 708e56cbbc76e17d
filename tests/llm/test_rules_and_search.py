"""Line rules and contamination search against plain Python over small made-up texts."""

import random
import re
from collections import Counter

from photonflow.llm import contamination, line_rules


def base(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_base_counts(spark):
    rng = random.Random(1)
    bits = ["a", "bé", "c#", " ", "\n", "\t", "\x0b", "|", " ", "word.", "\U0001f600", "\r\n"]
    rows = [(i, " ".join(rng.choices(bits, k=rng.choice((0, 2, 30, 200))))) for i in range(150)] + [(900, None), (901, ""), (902, "a b a b a")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, words string")
    got = {r[0]: tuple(r[1:7]) for r in line_rules.clean_lines(docs).collect()}
    assert got == {i: base(t) for i, t in rows}
    assert line_rules.clean_lines(docs.where("false")).collect() == []


def test_lines_are_removed_before_the_verdict(spark):
    prose = " ".join(f"The w{i}a has w{i}b and w{i}c." for i in range(12))
    page = f"home | about | contact\n{prose}\nCopyright 2020 Example. All rights reserved."
    menu = "\n".join(f"link{i} | page{i} | more{i} | next{i}" for i in range(30))
    docs = spark.createDataFrame([(1, page), (2, menu), (3, prose)], "doc_id long, text string")
    got = {r["doc_id"]: (r["kept"], r["clean_text"]) for r in line_rules.clean_lines(docs).collect()}
    assert got == {1: (True, prose), 2: (False, ""), 3: (True, prose)}


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [(i, " ".join(word() for _ in range(rng.choice((3, 8, 25, 60))))) for i in range(30)] + [(90, None), (91, "?!")]
    rows = []
    for i in range(60):
        text = [word() for _ in range(rng.choice((0, 20, 3000)))]
        part = rng.choice(items[:30])[1].split()
        for _ in range(rng.randint(0, 3)):
            part[rng.randrange(len(part))] = word()
        at = rng.randint(0, len(text))
        rows.append((i, " ".join([*text[:at], *part, *text[at:]]).upper()))
    rows.append((99, None))
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for d, text in rows:
        parts = lambda t, n: {tuple(t[i: i + n]) for i in range(len(t) - n + 1)}
        text = re.findall("[a-z0-9]+", (text or "").lower())
        for i, item in items:
            item = re.findall("[a-z0-9]+", item or "")
            own, s = (parts(t, min(5, len(item))) if item else set() for t in (text, item))
            if s and len(s & own) / len(s) >= 0.8:
                want.add((d, i))
    assert len(want) > 10
    for block in (8_000_000, 500):
        assert {(r[0], r[1]) for r in contamination.contaminated(docs, bench, block_chars=block).collect()} == want
    assert {r[0] for r in contamination.drop_contaminated(docs, bench).collect()} == {d for d, _ in rows} - {d for d, _ in want}
    assert contamination.contaminated(docs, bench.where("false")).collect() == []


def test_prose_of_many_languages_is_kept_and_long_notices_go(spark):
    """All texts are made up for the test."""
    some = lambda words, end: " ".join(f"{w}{i}" for i in range(12) for w in words.split()) + end
    prose = {
        "french": f"Il a dit « {some('le la dans une maison', '')} » et puis il est parti.",
        "german": f"Er sagte »{some('der die das und wenn', '')}« und ging dann fort.",
        "hindi": some("यह एक लंबा वाक्य है", "।"), "arabic": some("هذا نص طويل جدا هنا", "؟"), "thai": some("นี่ คือ ข้อความ ยาว มาก", ""),
        "mention": some("we read about cookies and", ".") + " " + some("then many other things came", ".") + some(" so it went on", "."),
    }
    notice = ("This page is licensed under a free licence, all rights reserved where it does not apply. We use cookies as our privacy "
              "policy says. By staying here you accept the terms of use. Subscribe to our letter or sign up for an account to go on reading, "
              "or click here to log in again if you have one already.")
    assert len(notice) > line_rules.NOTICE_CHARS
    trail = "Home » Shop » Shoes"
    rows = [(name, f"{trail}\n{text}\n{notice}") for name, text in prose.items()]
    got = {r["doc_id"]: r["clean_text"] for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == prose
    whole = spark.createDataFrame(list(prose.items()), "doc_id string, text string")
    assert {r["doc_id"] for r in line_rules.clean_lines(whole).where("kept").collect()} == set(prose)
