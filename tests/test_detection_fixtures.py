"""Detection log semantics on small built frames: thresholds, ranking, names and line text."""

import datetime as dt
import math

import numpy as np

from photonflow.operators import detections as det
from photonflow.sources.detection_log import parse_detection_lines
from photonflow.sources.label_maps import parse_label_maps

LABEL_MAP = """
# a comment line with item { id: 99 name: "ghost" }
item { name: "n1" id: 1 display_name: "person" }
item {
  id: 3
  name: "car"   # trailing comment
}
item { name: "n91" id: 91 display_name: "extra" }
item { display_name: "café, table " id: 4 name: "x#4" }
item { name: "dup" id: 1 display_name: "second" }
"""


def categories(spark):
    items = parse_label_maps(spark.createDataFrame([("m.pbtxt", LABEL_MAP)], "path string, content string"))
    return items, det.category_table(items, "m.pbtxt", 90)


def test_label_map_parsing(spark):
    items, cats = categories(spark)
    got = [(r.pos, r.id, r.name, r.display_name) for r in items.orderBy("pos").collect()]
    assert got == [(0, 1, "n1", "person"), (1, 3, "car", None), (2, 91, "n91", "extra"),
                   (3, 4, "x#4", "café, table "), (4, 1, "dup", "second")]
    assert {r.class_id: r.class_name for r in cats.collect()} == {1: "person", 3: "car", 4: "café, table "}


def frame_runs(spark, stamp, scores, classes):
    boxes = [[0.1, 0.1, 0.5, 0.5]] * len(scores)
    rows = [("v1", 0, stamp, stamp, float(len(scores)), scores, classes, boxes)]
    schema = ("video_id string, frame_idx long, started_at timestamp, finished_at timestamp, num_detections float, "
              "detection_scores array<float>, detection_classes array<float>, detection_boxes array<array<float>>")
    return spark.createDataFrame(rows, schema)


def test_log_lines(spark):
    _, cats = categories(spark)
    stamp = dt.datetime(2024, 1, 1, 0, 0, 0, 120000)
    runs = frame_runs(spark, stamp, [0.5625, 0.875, float(np.float32(0.6)), float("nan"), 0.75, 0.5],
                      [3.0, 1.0, 3.0, 1.0, 12.0, 1.0])
    rows = det.detection_log(runs, cats).orderBy("rank").collect()
    assert [r.line for r in rows] == [
        "2024-01-01 00:00:00.120000,0.875,1,person",
        "2024-01-01 00:00:00.120000,0.75,12,",
        "2024-01-01 00:00:00.120000,0.6,3,car",
    ]
    assert [r.slot for r in rows] == [1, 4, 2]
    whole = det.detection_log(frame_runs(spark, dt.datetime(2024, 1, 1, 5), [0.9], [4.0]), cats).first()
    assert whole.line == "2024-01-01 05:00:00,0.9,4,café, table "


def test_top_hundred_of_hundred_twenty(spark):
    scores = [float(np.float32((i * 37 % 120) / 120)) for i in range(120)]
    runs = frame_runs(spark, dt.datetime(2024, 1, 1), scores, [1.0] * 120)
    top = det.top_detections(runs).orderBy("rank").collect()
    assert len(top) == 100
    assert [r.score for r in top] == sorted(scores, reverse=True)[:100]


def test_log_parses_back(spark):
    lines = spark.createDataFrame(
        [("2024-01-01 00:00:00.120000,0.875,1,person",), ("2024-01-01 05:00:00,0.9,4,café, table ",),
         ("2024-01-01 00:00:00,0.6,12,",), ("garbage line",), ("2024-13-01 00:00:00,0.5,1,x",)], "line string")
    good, bad = parse_detection_lines(lines)
    got = sorted((str(r.detected_at), round(r.score, 6), r.class_id, r.class_name) for r in good.collect())
    assert got == [("2024-01-01 00:00:00", 0.6, 12, None), ("2024-01-01 00:00:00.120000", 0.875, 1, "person"),
                   ("2024-01-01 05:00:00", 0.9, 4, "café, table ")]
    assert sorted(r.line for r in bad.collect()) == ["2024-13-01 00:00:00,0.5,1,x", "garbage line"]
    assert not math.isnan(got[0][1])
