"""Labelling queries checked against a plain-Python reading of the same file bytes."""

import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from photonflow.operators import labeling as lab
from photonflow.plans import labelling as pl
from tests.compare import assert_same

RATING = re.compile(r'<xmp:Rating>([^<]*)</xmp:Rating>|xmp:Rating="([^"]*)"')


def brute_force(data_dir):
    rows = duckdb.sql(f"SELECT path, content, length FROM '{data_dir}/photo_files.parquet'").fetchall()
    out = {}
    for path, content, length in rows:
        text = bytes(content).decode("latin-1") if content is not None else ""
        m = RATING.search(text)
        raw = None if not m else (m.group(1) if m.group(0).startswith("<") else m.group(2))
        rating = None if raw is None else re.sub(r"[ \t]+", " ", raw.strip(" \t\r\n"))
        label = int(rating) if rating in {"1", "2", "3", "4", "5"} else None
        folder, name = path.split("/")[-2], path.split("/")[-1]
        out[path] = dict(raw=raw, rating=rating, label=label, folder=folder, name=name, length=length,
                         content=bytes(content) if content is not None else b"")
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, brute_force(d)


def test_extract_and_normalize(spark, case):
    d, ref = case
    got = {r.path: r.raw_rating for r in pl.extract_rating(spark, d).collect()}
    assert got == {p: v["raw"] for p, v in ref.items()}
    got = {r.path: r.rating for r in pl.normalize_rating(spark, d).collect()}
    assert got == {p: v["rating"] for p, v in ref.items()}


def test_labels_and_job(spark, case):
    d, ref = case
    got = {r.path: (r.rating, r.label) for r in pl.label_from_rating(spark, d).collect()}
    assert got == {p: (v["rating"], v["label"]) for p, v in ref.items()}
    job = {r.path: (r.folder, r.name, r.rating, r.label) for r in pl.photo_labelling_job(spark, d).collect()}
    assert job == {p: (v["folder"], v["name"], v["rating"], v["label"]) for p, v in ref.items()}


def test_unlabeled_counts_collisions(spark, case):
    d, ref = case
    un = {r.path for r in pl.unlabeled_files(spark, d).collect()}
    assert un == {p for p, v in ref.items() if v["label"] is None}
    counts = {(r.folder, r.label): (r.files, r.bytes) for r in pl.label_counts(spark, d).collect()}
    expect = Counter()
    size = Counter()
    for v in ref.values():
        expect[(v["folder"], v["label"])] += 1
        size[(v["folder"], v["label"])] += v["length"]
    assert counts == {k: (expect[k], size[k]) for k in expect}
    coll = {(r.label, r.name): (r.files, list(r.paths)) for r in pl.name_collisions(spark, d).collect()}
    groups = {}
    for p, v in ref.items():
        if v["label"] is not None:
            groups.setdefault((v["label"], v["name"]), []).append(p)
    assert coll == {k: (len(ps), sorted(ps)) for k, ps in groups.items() if len(ps) > 1}


def test_write_by_label_keeps_every_file(spark, case):
    d, ref = case
    rows = pl.write_by_label(spark, d).collect()
    labelled = {p for p, v in ref.items() if v["label"] is not None}
    assert {r.path for r in rows} == labelled
    assert len({r.out_path for r in rows}) == len(rows)
    for r in rows:
        assert r.out_path.split("/")[-2] == f"cat{ref[r.path]['label']}"
        local = r.out_path[len("file:"):] if r.out_path.startswith("file:") else r.out_path
        with open(local, "rb") as f:
            assert f.read() == ref[r.path]["content"]


def test_class_folders_and_save_modes(spark, tmp_dir):
    files = spark.createDataFrame([("in/a.png", b"abc")], "path string, content binary")
    rows = spark.createDataFrame([("in/a.png", "a.png", 3)], "path string, name string, label int")
    lab.write_by_label(files, rows, tmp_dir, "error")
    assert [sorted(names) for _, names, _ in os.walk(tmp_dir) if "cat1" in names] == [["cat1", "cat2", "cat3", "cat4", "cat5"]]
    with pytest.raises(FileExistsError):
        lab.write_by_label(files, rows, tmp_dir, "error")
    changed = files.withColumn("content", F.lit(b"xyz"))
    lab.write_by_label(changed, rows, tmp_dir, "overwrite")
    held = lambda: [(r.out_path.split("/")[-2:], r.label, bytes(r.content)) for r in pl.read_class_folders(spark, tmp_dir, True).collect()]
    assert held() == [(["cat3", "a.png"], 3, b"xyz")]
    # A photo rated anew leaves its old class.
    lab.write_by_label(changed, rows.withColumn("label", F.lit(5)), tmp_dir, "overwrite")
    assert held() == [(["cat5", "a.png"], 5, b"xyz")]
    more = files.withColumn("path", F.lit("in/b.png"))
    lab.write_by_label(more, rows.select(F.lit("in/b.png").alias("path"), F.lit("b.png").alias("name"), "label"), tmp_dir, "append")
    assert sorted(held()) == [(["cat3", "b.png"], 3, b"abc"), (["cat5", "a.png"], 5, b"xyz")]


def test_label_from_folder_and_unlabeled_list(spark, case):
    d, ref = case
    got = pl.label_from_folder(spark, d).collect()
    assert len(got) == sum(1 for v in ref.values() if v["label"] is not None)
    assert Counter(r.label for r in got) == Counter(v["label"] for v in ref.values() if v["label"] is not None)
    names = Counter(r.name for r in pl.write_unlabeled(spark, d).collect())
    assert names == Counter(v["name"] for v in ref.values() if v["label"] is None)


def test_scan_matches_sql(spark, sf001):
    assert_same(pl.scan_image_files(spark, sf001), sf001, pl.SCAN_IMAGE_FILES_SQL)


def test_one_folder_is_read_by_several_tasks(spark, tmp_dir, monkeypatch):
    from photonflow.sources import files

    monkeypatch.setattr(files, "PAGE_FILES", 7)
    monkeypatch.setattr(files, "READ_BYTES", 25)
    os.makedirs(f"{tmp_dir}/busy/inner")
    held = {f"_{i} ü.bin": bytes([i]) * i for i in range(60)}
    for name, content in held.items():
        with open(f"{tmp_dir}/busy/{name}", "wb") as f:
            f.write(content)
    read = files.list_files(spark, tmp_dir, ["busy", "missing"], with_content=True)
    rows = read.withColumn("task", F.spark_partition_id()).collect()
    assert {r.path.rsplit("/", 1)[1]: bytes(r.content) for r in rows} == held and len(rows) == len(held)
    assert all(r.folder == "busy" and r.length == len(r.content) for r in rows)
    assert len({r.task for r in rows}) > 1
    assert files.list_files(spark, tmp_dir, ["missing"], with_content=True).count() == 0
