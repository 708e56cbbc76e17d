"""Frame operators on small built frames: channel swap, drawing, raw segments and storage."""

import datetime as dt

import numpy as np

from photonflow.functions.drawing import draw_boxes
from photonflow.sources.video import decode_raw_segments, decode_video_files

T0 = dt.datetime(2024, 1, 1)
SCHEMA = ("video_id string, frame_idx long, captured_at timestamp, "
          "image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>")


def frame_rows(spark, frames):
    rows = [(v, i, T0 + dt.timedelta(seconds=i), ("o", h, w, c, 16 if c == 3 else -1, data))
            for v, i, h, w, c, data in frames]
    return spark.createDataFrame(rows, SCHEMA)


def test_box_outline_thickness():
    img = np.zeros((16, 16, 3), dtype=np.uint8)
    out = draw_boxes(img, np.array([[0.25, 0.25, 0.75, 0.75]]), np.array([1]), thickness=2)
    painted = out.any(axis=2)
    # An 9x9 box (rows and columns 4..12) with a 2-pixel outline: 81 - 5*5 painted pixels.
    assert painted.sum() == 81 - 25
    assert not painted[:4].any() and not painted[13:].any()


def test_captions_name_the_class():
    black = np.zeros((24, 40, 3), dtype=np.uint8)
    box, ids = np.array([[0.5, 0.1, 0.9, 0.6]]), np.array([1])
    cat, dog, none = (draw_boxes(black, box, ids, 1, c) for c in (["cat 90%"], ["dog 90%"], None))
    assert (cat != dog).any() and (cat[12:] == dog[12:]).all()
    assert not none[:12].any()
    edge = draw_boxes(black[:4], np.array([[0.0, 0.9, 1.0, 1.0]]), ids, 1, ["a long name ß 5%"])
    assert edge.shape == (4, 40, 3)


def test_raw_segments_decode_in_order(spark):
    px = [np.full((2, 3, 3), i, dtype=np.uint8).tobytes() for i in range(5)]
    files = spark.createDataFrame(
        [("s/cam/10.bgr24", b"".join(px[:3])), ("s/cam/13.bgr24", b"".join(px[3:]) + b"\x00")],
        "path string, content binary")
    got = decode_raw_segments(files, 3, 2).orderBy("frame_idx").collect()
    assert [(r.video_id, r.frame_idx) for r in got] == [("cam", i) for i in range(10, 15)]
    assert [bytes(r.image.data) for r in got] == px


def test_user_decoder_runs_per_segment(spark):
    def decoder(content):
        # A made-up container for the test: one byte per frame, each frame 1 x 1 gray.
        return [(1, 1, 1, bytes([b])) for b in content]

    files = spark.createDataFrame([("x/cam/5.raw", b"\x01\x02"), ("x/door/0.raw", b"\x03")], "path string, content binary")
    got = sorted((r.video_id, r.frame_idx, bytes(r.image.data), r.image.mode)
                 for r in decode_video_files(files, decoder).collect())
    assert got == [("cam", 5, b"\x01", 0), ("cam", 6, b"\x02", 0), ("door", 0, b"\x03", 0)]
