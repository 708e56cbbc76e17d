"""Image decoding and classification: PNG round trips, coverage of labelled files, split and accuracy laws."""

import math
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

from photonflow.functions.png import decode_png, decode_pngs
from photonflow.plans import classification as pc


def _chunk(kind, data):
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def make_png(rgb: np.ndarray, filt: int) -> bytes:
    """Encode an RGB array as a PNG with every row using filter type ``filt`` (test fixture)."""
    h, w, _ = rgb.shape
    raw = b""
    prev = np.zeros(w * 3, dtype=np.int32)
    for y in range(h):
        line = rgb[y].reshape(-1).astype(np.int32)
        left = np.concatenate([np.zeros(3, dtype=np.int32), line[:-3]])
        upleft = np.concatenate([np.zeros(3, dtype=np.int32), prev[:-3]])
        if filt == 0:
            enc = line
        elif filt == 1:
            enc = line - left
        elif filt == 2:
            enc = line - prev
        elif filt == 3:
            enc = line - ((left + prev) >> 1)
        else:
            p = left + prev - upleft
            pa, pb, pc_ = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc_), left, np.where(pb <= pc_, prev, upleft))
            enc = line - pred
        raw += bytes([filt]) + (enc & 255).astype(np.uint8).tobytes()
        prev = line
    ihdr = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


@pytest.mark.parametrize("filt", [0, 1, 2, 3, 4])
def test_png_round_trip(filt):
    rgb = np.random.default_rng(filt).integers(0, 256, size=(9, 13, 3), dtype=np.uint8)
    h, w, c, mode, data = decode_png(make_png(rgb, filt))
    assert (h, w, c, mode) == (9, 13, 3, 16)
    assert np.array_equal(np.frombuffer(data, np.uint8).reshape(9, 13, 3), rgb[:, :, ::-1])


def test_pngs_of_mixed_sizes_and_filters_decode_together():
    draw = np.random.default_rng(3)
    pictures = [draw.integers(0, 256, (h, w, 3), dtype=np.uint8) for h, w in [(5, 9), (9, 5), (5, 9), (1, 1), (5, 9), (1, 7), (300, 200)]]
    files = [make_png(p, i % 5) for i, p in enumerate(pictures)]
    broken = [None, b"", files[0][:-1]]
    got = decode_pngs([*broken, *files])
    assert got[:3] == [None] * 3
    assert [g[-1] for g in got[3:]] == [p[:, :, ::-1].tobytes() for p in pictures]


def test_png_rejects_broken_files():
    # Truncated and non-image byte strings made up for the test.
    good = make_png(np.zeros((4, 4, 3), dtype=np.uint8), 0)
    assert decode_png(good) is not None
    assert decode_png(b"") is None
    assert decode_png(good[:-12]) is None
    assert decode_png(good[: len(good) // 2]) is None
    assert decode_png(b"plain text notes") is None


@pytest.fixture(scope="module")
def images(spark, sf001):
    return pc.read_images(spark, sf001).collect()


def test_read_and_quarantine_cover_labelled_files(spark, sf001, images):
    bad = pc.undecodable_images(spark, sf001).collect()
    good = {r.path for r in images}
    assert good.isdisjoint({r.path for r in bad})
    labelled = pc._decoded(spark, sf001).count()
    assert len(good) + len(bad) == labelled
    for r in images:
        assert len(r.data) == r.height * r.width * r.nChannels and r.mode == 16


def test_split_is_roughly_ninety_ten(spark, sf001):
    rows = pc.split_per_class(spark, sf001).collect()
    per = Counter(r.label for r in rows)
    test = Counter(r.label for r in rows if r.split == "test")
    for label, n in per.items():
        assert abs(test[label] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    again = {r.path: r.split for r in pc.split_per_class(spark, sf001).collect()}
    assert again == {r.path: r.split for r in rows}


def test_accuracy_beats_majority_class(spark, sf001):
    scored = pc.classify_images(spark, sf001).collect()
    split = pc.split_per_class(spark, sf001).collect()
    train_labels = Counter(r.label for r in split if r.split == "train")
    assert {r.prediction for r in scored} <= {float(x) for x in train_labels}
    majority = train_labels.most_common(1)[0][0]
    acc = sum(r.prediction == r.label for r in scored) / len(scored)
    assert acc >= sum(r.label == majority for r in scored) / len(scored)
    for r in scored:
        assert len(r.probability) == 6 and abs(sum(r.probability) - 1) < 1e-6
        assert r.prediction == float(int(np.argmax(r.probability)))


def test_preview_is_ordered_and_bounded(spark, sf001):
    rows = pc.preview_predictions(spark, sf001).collect()
    paths = [r.path for r in rows]
    assert paths == sorted(paths, key=lambda p: p.encode()) and len(rows) <= 200


def test_odd_tables_classify(spark, data_root):
    rows = pc.image_classification_job(spark, os.path.join(data_root, "odd")).collect()
    assert all(r.prediction is not None for r in rows)


def test_no_image_is_judged_by_a_model_that_saw_a_copy(spark):
    """Made-up images of one colour per class. Label 9 occurs on copies of a single image only."""
    from photonflow.operators import classify

    def image(path, label, b, g, r):
        return path, label, 2, 2, 3, 16, bytearray([b, g, r] * 4)

    rows = [image(f"{c}-{i}", c, *(200 if j == c else i for j in range(3))) for c in range(3) for i in range(20)]
    rows += [image(f"odd-{i}", 9, 255, 255, 255) for i in range(4)]
    df = spark.createDataFrame(rows, "path string, label int, height int, width int, nChannels int, mode int, data binary")
    got = {r.path: r for r in classify.judge_unseen(df, parts=3).collect()}
    assert set(got) == {r[0] for r in rows}
    assert all(r.label_probability == 0 and r.prediction != 9 for r in got.values() if r.label == 9)
    assert sum(r.prediction == r.label for r in got.values()) >= 55
    alone = classify.judge_unseen(df.where("label = 9")).collect()
    assert [(r.prediction, r.label_probability) for r in alone] == [(None, 0.0)] * 4


def test_unrated_photos_get_a_class_or_are_rejected(spark, sf001):
    from photonflow.plans import labelling
    from photonflow.sources.tables import table

    got = pc.unrated_photos_job(spark, sf001).collect()
    unlabelled = {r.path: r.rating for r in labelling.unlabeled_files(spark, sf001).collect()}
    assert got and len({r.path for r in got}) == len(got)
    assert all(unlabelled[r.path] == r.rating and r.prediction in (1, 2, 3, 4, 5) and 0 < r.confidence <= 1 for r in got)
    files = {r.path: bytes(r.content) for r in table(spark, sf001, "photo_files").collect() if r.path in unlabelled}
    assert {p for p, content in files.items() if decode_png(content)} == {r.path for r in got}
