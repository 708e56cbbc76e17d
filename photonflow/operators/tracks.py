"""Following objects from frame to frame by the overlap of their boxes.

Every video is cut into stretches of frames, so that one long video is spread over many tasks. A task
follows the objects of its stretch and looks one frame ahead, into the first frame of the next. Only the
tracks that reach such an edge are then joined along the video.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photonflow.operators.appearances import numbered_frames
from photonflow.operators.detections import FRAME
from photonflow.session import materialize

STRETCH_FRAMES = 10_000

_PIECE = ("video_id string, first_frame long, first_place long, first_rank int, last_frame long, next_place long, "
          "next_rank int, class_id int, class_name string, detections long, best_score float")
TRACK = ["video_id", "first_frame", "first_rank", "last_frame", "class_id", "class_name", "detections", "best_score"]


def overlaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every box of ``a`` and of ``b`` (rows of ymin, xmin, ymax, xmax): the area both share, divided by
    the area that they cover together; 0 without a shared area or with a missing coordinate."""
    low = np.maximum(a[:, None, :2], b[None, :, :2])
    high = np.minimum(a[:, None, 2:], b[None, :, 2:])
    shared = np.clip(high - low, 0, None).prod(axis=2)
    area = lambda boxes: (boxes[:, 2:] - boxes[:, :2]).prod(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        share = shared / (area(a)[:, None] + area(b)[None, :] - shared)
    return np.where(shared > 0, share, 0.0)


def links(boxes: np.ndarray, classes: np.ndarray, next_boxes: np.ndarray, next_classes: np.ndarray) -> list[tuple[int, int]]:
    """Pair the objects of two successive frames, both in rank order: greatest overlap first, then the lowest
    rank in the earlier frame, then in the later. Only objects of one class are paired, and each at most once."""
    share = np.where(classes[:, None] == next_classes[None, :], overlaps(boxes, next_boxes), 0.0)
    here, there = np.nonzero(share > 0)
    pairs, used, taken = [], set(), set()
    for i in np.lexsort((there, here, -share[here, there])):
        a, b = int(here[i]), int(there[i])
        if a not in used and b not in taken:
            used.add(a)
            taken.add(b)
            pairs.append((a, b))
    return pairs


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """The tracks of one stretch. Its ``ahead`` rows belong to the next stretch: they end tracks, but start none."""
    rows = rows.sort_values(["place", "rank"], ignore_index=True)
    boxes = rows[["ymin", "xmin", "ymax", "xmax"]].to_numpy(dtype=np.float64)
    # Detections without a class id match none.
    classes = rows["class_id"].to_numpy(dtype=np.float64, na_value=np.nan)
    place = rows["place"].to_numpy()
    after = np.full(len(rows), -1)
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    ends = np.r_[starts[1:], len(rows)]
    for a, b, c in zip(starts[:-1], starts[1:], ends[1:]):
        if place[b] == place[a] + 1:
            for i, j in links(boxes[a:b], classes[a:b], boxes[b:c], classes[b:c]):
                after[a + i] = b + j
    track = np.arange(len(rows))
    for i in np.flatnonzero(after >= 0):
        track[after[i]] = track[i]

    own = ~rows["ahead"].to_numpy(dtype=bool)
    onward = np.flatnonzero((after >= 0) & own)
    onward = onward[~own[after[onward]]]
    next_place, next_rank = pd.Series(pd.NA, rows.index, "Int64"), pd.Series(pd.NA, rows.index, "Int32")
    next_place.iloc[track[onward]] = place[after[onward]]
    next_rank.iloc[track[onward]] = rows["rank"].to_numpy()[after[onward]]
    groups = rows[own].groupby(track[own])
    first = rows.loc[np.unique(track[own])]
    return pd.DataFrame({
        "video_id": first["video_id"], "first_frame": first["frame_idx"], "first_place": first["place"],
        "first_rank": first["rank"], "last_frame": groups["frame_idx"].max(), "next_place": next_place[first.index],
        "next_rank": next_rank[first.index], "class_id": first["class_id"], "class_name": first["class_name"],
        "detections": groups.size(), "best_score": groups["score"].max(),
    })


def _join_along(pieces: pd.DataFrame) -> pd.DataFrame:
    """Join one video's tracks where one ends in the object that the next begins with."""
    pieces = pieces.sort_values(["first_place", "first_rank"], ignore_index=True)
    begins = {at: i for i, at in enumerate(zip(pieces["first_place"], pieces["first_rank"]))}
    track = np.arange(len(pieces))
    for i in np.flatnonzero(pieces["next_place"].notna()):
        track[begins[int(pieces["next_place"].iat[i]), int(pieces["next_rank"].iat[i])]] = track[i]
    groups = pieces.groupby(track)
    return pieces.loc[np.unique(track)].assign(
        last_frame=groups["last_frame"].max(), detections=groups["detections"].sum(), best_score=groups["best_score"].max())


def object_tracks(inferred: DataFrame, detections: DataFrame, stretch_frames: int = STRETCH_FRAMES) -> DataFrame:
    """One row per object followed through successive frames, a lone detection included.

    ``inferred`` holds the frames that a detector has seen, one row each; all others are passed over, while
    a seen frame without the object ends its track. A task holds the detections of ``stretch_frames``
    frames. Tracks that cross an edge between stretches meet in one task per video: at most one per object
    in the first frame of each stretch, and its predecessor.
    """
    box = [F.col(f"box.{side}").cast("double").alias(side) for side in ("ymin", "xmin", "ymax", "xmax")]
    seen = detections.select(*FRAME, "rank", "score", "class_id", "class_name", *box)
    seen = seen.join(numbered_frames(inferred).select(*FRAME, "place"), FRAME)
    stretch, opens = F.floor(F.col("place") / stretch_frames), F.col("place") % stretch_frames == 0
    own, before = F.struct(stretch.alias("stretch"), F.lit(False).alias("ahead")), F.struct(
        (stretch - 1).alias("stretch"), F.lit(True).alias("ahead"))
    dealt = seen.select("*", F.explode(F.when(opens, F.array(own, before)).otherwise(F.array(own))).alias("__at"))
    dealt = dealt.select("*", "__at.stretch", "__at.ahead").drop("__at")
    pieces = dealt.groupBy("video_id", "stretch").applyInPandas(_follow, _PIECE)
    pieces = materialize(pieces, "stretch-tracks")
    edge = F.col("next_place").isNotNull() | (F.col("first_place") % stretch_frames == 0)
    joined = pieces.where(edge).groupBy("video_id").applyInPandas(_join_along, _PIECE)
    return pieces.where(~edge).select(*TRACK).union(joined.select(*TRACK))
