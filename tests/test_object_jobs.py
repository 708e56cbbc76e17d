"""Objects followed through a video and cut out of its frames, against plain Python."""

import math
import os
import random

import pytest
from photonflow.operators.tracks import object_tracks
from photonflow.plans import detection as dq
from photonflow.sources.tables import table

BOX = "box struct<ymin:float,xmin:float,ymax:float,xmax:float>"
FOUND = f"video_id string, frame_idx long, rank int, score float, class_id int, class_name string, {BOX}"


def _share(a, b):
    if any(v is None or math.isnan(v) for v in (*a, *b)):
        return 0.0
    high, wide = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    if high <= 0 or wide <= 0:
        return 0.0
    both = high * wide
    return both / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - both)


def _plain_tracks(inferred, found):
    """Follow every object by the stated rule, one pair of frames after the other."""
    by_frame = {frame: [] for frame in inferred}
    for row in found:
        by_frame[row[0], row[1]].append(row)
    tracks, current, last = [], {}, None
    for frame in sorted(by_frame):
        rows = sorted(by_frame[frame], key=lambda r: r[2])
        before = current if last and last[0] == frame[0] else {}
        pairs = sorted((-_share(old[6], new[6]), old[2], new[2]) for old, _ in before.values() for new in rows
                       if old[4] is not None and old[4] == new[4] and _share(old[6], new[6]) > 0)
        linked, used = {}, set()
        for _, old, new in pairs:
            if old not in used and new not in linked:
                used.add(old)
                linked[new] = before[old][1]
        current = {}
        for row in rows:
            track = linked.get(row[2])
            if track is None:
                track = []
                tracks.append(track)
            track.append(row)
            current[row[2]] = (row, track)
        last = frame
    return sorted((t[0][0], t[0][1], t[0][2], t[-1][1], t[0][4], t[0][5], len(t), max(r[3] for r in t)) for t in tracks)


def _crowd(seed):
    """Made-up detections: boxes on a coarse grid, so that equal overlaps are common."""
    draw = random.Random(seed)
    inferred, found = [], []
    for video, frames in (("a", 60), ("b", 7), ("c", 1)):
        for frame in sorted(draw.sample(range(3 * frames), frames)):
            inferred.append((video, frame))
            for rank in range(1, draw.choice([0, 1, 3, 5]) + 1 if video != "a" else draw.choice([1, 4, 6])):
                top, left = draw.randrange(3) / 4, draw.randrange(3) / 4
                box = (top, left, top + draw.choice([0.25, 0.5]), left + 0.5)
                if draw.random() < 0.05:
                    box = (draw.choice([None, float("nan")]), *box[1:])
                kind = draw.choice([1, 1, 1, 2])
                found.append((video, frame, rank, draw.randrange(5, 8) / 8, kind, {1: "one"}.get(kind), box))
    return inferred, found


@pytest.mark.parametrize("stretch", [2, 5, 10_000])
def test_tracks_equal_a_plain_search(spark, stretch):
    inferred, found = _crowd(stretch)
    got = object_tracks(spark.createDataFrame(inferred, "video_id string, frame_idx long"),
                        spark.createDataFrame(found, FOUND).repartition(5), stretch).collect()
    expected = _plain_tracks(inferred, found)
    assert sorted(map(tuple, got), key=lambda r: r[:3]) == expected
    assert max(r.detections for r in got) > 2


def test_tracks_cover_all_detections(spark, sf001):
    tracks = {}
    for r in dq.object_tracks_job(spark, sf001).collect():
        tracks[r.video_id] = tracks.get(r.video_id, 0) + r.detections
    counted = {r.video_id: r.detections for r in dq.count_detections(spark, sf001).collect() if r.detections}
    assert tracks == counted


def test_no_detections_give_no_tracks(spark):
    none = spark.createDataFrame([], FOUND)
    assert object_tracks(none.select("video_id", "frame_idx"), none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cut_outs_equal_plain_slices(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    images = {(r.video_id, r.frame_idx): r.image for r in table(spark, d, "video_frames").collect()}
    expected = {}
    for r in dq.detections(spark, d).collect():
        image, box = images.get((r.video_id, r.frame_idx)), r.box
        piece = (None, None, None)
        if image is not None and image.height > 0 and not any(v is None or math.isnan(v) for v in box):
            h, w = image.height, image.width
            ys = range(max(0, math.floor(box.ymin * h)), min(h, math.ceil(box.ymax * h)))
            xs = range(max(0, math.floor(box.xmin * w)), min(w, math.ceil(box.xmax * w)))
            if ys and xs:
                piece = (len(ys), len(xs), b"".join(image.data[3 * (y * w + x):3 * (y * w + x) + 3] for y in ys for x in xs))
        expected[r.video_id, r.frame_idx, r.rank] = (r.class_id, r.class_name, *piece)
    got = dq.object_crops_job(spark, d).collect()
    assert len(got) == len(expected)
    assert {(r.video_id, r.frame_idx, r.rank): (r.class_id, r.class_name, r.height, r.width, r.data and bytes(r.data))
            for r in got} == expected
