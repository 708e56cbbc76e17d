"""When objects enter and leave a video: runs of successive frames that show a class.

Videos are cut into ranges of frames, so that one long video is spread over many tasks. Runs are found
within each range; only the few that touch the edge of a range are then joined across ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photonflow.operators.detections import FRAME

RANGE_FRAMES = 100_000


def numbered_frames(frames: DataFrame, range_frames: int = RANGE_FRAMES) -> DataFrame:
    """``frames`` (distinct) with ``place``, their number within the video, and the places at which
    their range begins and ends (``opens``, ``closes``)."""
    rows = frames.select(*FRAME).withColumn("range", F.floor(F.col("frame_idx") / range_frames))
    earlier = Window.partitionBy("video_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("video_id", "range").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy("video_id", "range").orderBy("frame_idx"))
    return rows.withColumn("inside", inside).join(sizes, ["video_id", "range"]).select(
        *FRAME, "range", (F.col("before") + F.col("inside")).alias("place"),
        (F.col("before") + 1).alias("opens"), (F.col("before") + F.col("n")).alias("closes"),
    )


def _joined(runs: DataFrame, *by: str) -> DataFrame:
    return runs.groupBy("video_id", "class_id", *by).agg(
        F.max("class_name").alias("class_name"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("first_frame").alias("first_frame"), F.max("last_frame").alias("last_frame"),
        F.sum("frames").alias("frames"), F.sum("detections").alias("detections"), F.max("most").alias("most"),
        F.min("opens").alias("opens"), F.max("closes").alias("closes"),
    )


def appearances(inferred: DataFrame, detections: DataFrame, range_frames: int = RANGE_FRAMES) -> DataFrame:
    """One row per longest run of successive frames that each show at least one object of a class.

    ``inferred`` holds the frames that a detector has seen, one row each; all others are passed over.
    Gives the first and last frame of a run, its number of frames and detections, and the ``most``
    detections in one frame.
    """
    shown = detections.groupBy(*FRAME, "class_id").agg(
        F.max("class_name").alias("class_name"), F.count(F.lit(1)).alias("detections"))
    shown = shown.join(numbered_frames(inferred, range_frames), FRAME)
    in_range = Window.partitionBy("video_id", "class_id", "range").orderBy("place")
    frames = shown.select(
        "*", (F.col("place") - F.row_number().over(in_range)).alias("run"), F.lit(1).alias("frames"),
        F.col("detections").alias("most"), F.col("place").alias("first"), F.col("place").alias("last"),
        F.col("frame_idx").alias("first_frame"), F.col("frame_idx").alias("last_frame"),
    )
    runs = _joined(frames, "range", "run").drop("range", "run")
    edge = (F.col("first") == F.col("opens")) | (F.col("last") == F.col("closes"))
    along = Window.partitionBy("video_id", "class_id").orderBy("first")
    apart = F.coalesce(F.lag("last").over(along) + 1 != F.col("first"), F.lit(True)).cast("long")
    edges = runs.where(edge).withColumn("apart", apart).withColumn("run", F.sum("apart").over(along))
    columns = ["video_id", "class_id", "class_name", "first_frame", "last_frame", "frames", "detections", "most"]
    return runs.where(~edge).select(*columns).union(_joined(edges, "run").select(*columns))


def with_times(found: DataFrame, frames: DataFrame) -> DataFrame:
    """Add when the first and the last frame of each appearance were captured, null for unknown frames."""
    times = frames.groupBy(*FRAME).agg(F.min("captured_at").alias("at"))
    for end in ("first", "last"):
        found = found.join(times.select("video_id", F.col("frame_idx").alias(f"{end}_frame"), F.col("at").alias(f"{end}_seen")),
                           ["video_id", f"{end}_frame"], "left")
    return found
