"""Detector results to a typed detection log.

Per-frame work (ranking slots, thresholding, formatting) happens inside the
row that holds a frame's arrays, with higher-order array functions; the only
shuffles are the per-frame choice of the latest run and the per-video
aggregates.  The class-name table is bounded by the maximum class id, so it is
always broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from photonflow.functions.text import float_text, timestamp_text

FRAME = ["video_id", "frame_idx"]
RUN_FIELDS = ["started_at", "finished_at", "num_detections", "detection_scores", "detection_classes", "detection_boxes"]


def latest_runs(outputs: DataFrame, fields: list[str] = RUN_FIELDS) -> DataFrame:
    """One row per frame with a delivered run (``finished_at`` not null): the run with the
    greatest ``started_at`` (ties: greatest ``finished_at``), and ``runs``, the number of runs of
    the frame, delivered or not. ``fields``, a leading part of ``RUN_FIELDS``, says what to read and
    shuffle of each run; without the arrays that is little."""
    delivered = F.when(F.col("finished_at").isNotNull(), F.struct(*fields))
    per_frame = outputs.groupBy(*FRAME).agg(F.max(delivered).alias("__run"), F.count(F.lit(1)).alias("runs"))
    return per_frame.filter(F.col("__run").isNotNull()).select(
        *FRAME, *[F.col(f"__run.{f}").alias(f) for f in fields], F.col("runs").cast("long")
    )


def latest_inference(outputs: DataFrame) -> DataFrame:
    return latest_runs(outputs, ["started_at", "finished_at", "num_detections"])


def _box(boxes: Column, i: Column) -> Column:
    b = F.get(boxes, i)
    return F.struct(
        F.get(b, 0).alias("ymin"), F.get(b, 1).alias("xmin"), F.get(b, 2).alias("ymax"), F.get(b, 3).alias("xmax")
    )


def explode_detections(runs: DataFrame) -> DataFrame:
    """One row per array position of each frame's run: slot, score, integer class, box."""
    exploded = runs.select(
        *FRAME, "detection_classes", "detection_boxes", F.posexplode("detection_scores").alias("slot", "score")
    )
    return exploded.select(
        *FRAME,
        F.col("slot").cast("int"),
        F.col("score").cast("float"),
        F.get("detection_classes", F.col("slot")).cast("int").alias("class_id"),
        _box(F.col("detection_boxes"), F.col("slot")).alias("box"),
    )


def _score_order(left: Column, right: Column) -> Column:
    """Comparator: score descending, NaN and null after every number, ties by slot ascending."""
    lb = left.score.isNull() | F.isnan(left.score)
    rb = right.score.isNull() | F.isnan(right.score)
    return (
        F.when(lb & ~rb, 1)
        .when(~lb & rb, -1)
        .when(~lb & ~rb & (left.score > right.score), -1)
        .when(~lb & ~rb & (left.score < right.score), 1)
        .when(left.slot < right.slot, -1)
        .when(left.slot > right.slot, 1)
        .otherwise(0)
    )


def ranked_slots(runs: DataFrame, k: int = 100, keep=("finished_at",)) -> DataFrame:
    """The best ``k`` slots of each frame, ranked inside the frame's row (no shuffle)."""
    slots = F.transform("detection_scores", lambda s, i: F.struct(i.alias("slot"), s.alias("score")))
    best = F.slice(F.array_sort(slots, _score_order), 1, k)
    exploded = runs.select(
        *FRAME, *keep, "detection_classes", "detection_boxes", F.posexplode(best).alias("__pos", "__s")
    )
    return exploded.select(
        *FRAME,
        *keep,
        (F.col("__pos") + 1).cast("int").alias("rank"),
        F.col("__s.slot").cast("int").alias("slot"),
        F.col("__s.score").cast("float").alias("score"),
        F.get("detection_classes", F.col("__s.slot")).cast("int").alias("class_id"),
        _box(F.col("detection_boxes"), F.col("__s.slot")).alias("box"),
    )


def top_detections(runs: DataFrame, k: int = 100) -> DataFrame:
    return ranked_slots(runs, k, keep=())


def filter_detections(df: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Scores strictly above ``min_score`` after exact widening to double; NaN never passes."""
    s = F.col("score").cast("double")
    return df.filter(s.isNotNull() & ~F.isnan(s) & (s > F.lit(float(min_score))))


def category_table(label_items: DataFrame, path: str, max_classes: int = 90, use_display_name: bool = True) -> DataFrame:
    """Class id to name for ids 1..max_classes; display name preferred; the first item wins per id."""
    items = label_items.filter((F.col("path") == path) & F.col("id").between(1, max_classes))
    name = F.coalesce("display_name", "name") if use_display_name else F.col("name")
    first = F.min(F.struct(F.col("pos"), name.alias("n"))).alias("__first")
    return items.groupBy(F.col("id").cast("int").alias("class_id")).agg(first).select(
        "class_id", F.col("__first.n").alias("class_name")
    )


def attach_class_names(df: DataFrame, categories: DataFrame, strict: bool = False) -> DataFrame:
    """Left-join class names; unknown ids keep a null name, or raise when ``strict``.

    The category table holds at most ``max_classes`` rows, so broadcasting it is safe.
    """
    cats = F.broadcast(categories.select("class_id", "class_name"))
    if strict:
        missing = df.select("class_id").join(cats, "class_id", "left_anti").limit(1).collect()
        if missing:
            raise KeyError(f"class id {missing[0][0]} is not in the category table")
    return df.join(cats, "class_id", "left")


def format_detection_lines(df: DataFrame) -> Column:
    """``time,score,class id,name`` with no quoting; an unknown name prints as nothing."""
    return F.concat_ws(
        ",",
        timestamp_text("detected_at"),
        float_text("score"),
        F.col("class_id").cast("string"),
        F.coalesce(F.col("class_name"), F.lit("")),
    )


def detection_log(runs: DataFrame, categories: DataFrame, k: int = 100, min_score: float = 0.6,
                  strict: bool = False) -> DataFrame:
    """Typed detection rows with log lines, from per-frame latest runs."""
    ranked = ranked_slots(runs, k, keep=("finished_at",)).withColumnRenamed("finished_at", "detected_at")
    kept = filter_detections(ranked, min_score)
    named = attach_class_names(kept, categories, strict)
    return named.select(
        *FRAME, "rank", "slot", "detected_at", "score", "class_id", "class_name", "box",
        format_detection_lines(named).alias("line"),
    )


def count_detections(videos: DataFrame, detections: DataFrame) -> DataFrame:
    """Detections per video, keeping videos with none (count 0)."""
    counts = detections.groupBy("video_id").agg(F.count(F.lit(1)).alias("detections"))
    return (
        videos.select("video_id").distinct()
        .join(counts, "video_id", "left")
        .select("video_id", F.coalesce("detections", F.lit(0)).cast("long").alias("detections"))
    )


def detections_by_class(detections: DataFrame) -> DataFrame:
    return detections.groupBy("video_id", "class_id").agg(
        F.max("class_name").alias("class_name"),
        F.count(F.lit(1)).cast("long").alias("detections"),
        F.countDistinct("frame_idx").cast("long").alias("frames"),
        F.max("score").alias("best_score"),
    )


def frame_detection_counts(frames: DataFrame, runs: DataFrame, detections: DataFrame) -> DataFrame:
    keys = frames.select(*FRAME).distinct()
    inferred = runs.select(*FRAME, F.lit(True).alias("inferred"))
    counts = detections.groupBy(*FRAME).agg(F.count(F.lit(1)).alias("detections"))
    return keys.join(inferred, FRAME, "left").join(counts, FRAME, "left").select(
        *FRAME,
        F.coalesce("inferred", F.lit(False)).alias("inferred"),
        F.coalesce("detections", F.lit(0)).cast("long").alias("detections"),
    )


def _seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def throughput_stats(outputs: DataFrame) -> DataFrame:
    """Latency, elapsed time and frames per second per video over delivered runs, retries included."""
    runs = outputs.filter(F.col("finished_at").isNotNull())
    agg = runs.groupBy("video_id").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.countDistinct("frame_idx").cast("long").alias("frames"),
        F.min("started_at").alias("first_start"),
        F.max("finished_at").alias("last_finish"),
        F.avg(_seconds("finished_at", "started_at")).alias("mean_latency_s"),
    )
    elapsed = _seconds("last_finish", "first_start")
    return agg.select(
        "video_id", "runs", "frames", "first_start", "last_finish", elapsed.alias("elapsed_s"), "mean_latency_s",
        F.when(elapsed > 0, F.col("runs") / elapsed).alias("fps"),
    )


def latency_quantiles(outputs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per video (each a latency that occurred)."""
    runs = outputs.filter(F.col("finished_at").isNotNull()).withColumn("lat", _seconds("finished_at", "started_at"))
    q = F.percentile_approx("lat", [0.5, 0.9, 0.99], accuracy)
    return runs.groupBy("video_id").agg(F.count(F.lit(1)).cast("long").alias("runs"), q.alias("q")).select(
        "video_id", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
