"""Detection jobs over ``detector_outputs``, ``label_maps`` and ``video_frames``.

Raw detector tensors (one run per frame, sometimes retried) become a typed
detection log: the latest delivered run per frame, its best 100 slots, those
scoring strictly above 0.6, class names from the label map, and the log line
``time,score,class id,name``.  Each public function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photonflow.operators import appearances as app
from photonflow.operators import detections as det
from photonflow.operators import frames as frm
from photonflow.operators import tracks as trk
from photonflow.session import materialize, scratch_path
from photonflow.sources import detection_log
from photonflow.sources.label_maps import parse_label_maps
from photonflow.sources.tables import table

LABEL_MAP = "models/detector_v3/objects_label_map.pbtxt"
MAX_CLASSES = 90
TOP_K = 100
MIN_SCORE = 0.6


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.latest_runs(table(spark, data_dir, "detector_outputs"))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.category_table(read_label_map(spark, data_dir), LABEL_MAP, MAX_CLASSES, True)


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed detection log with lines (the rows of the whole detection job)."""
    return det.detection_log(runs(spark, data_dir), categories(spark, data_dir), TOP_K, MIN_SCORE)


def latest_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.latest_inference(table(spark, data_dir, "detector_outputs"))


def explode_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.explode_detections(runs(spark, data_dir))


def top_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.top_detections(runs(spark, data_dir), TOP_K)


def filter_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.filter_detections(top_detections(spark, data_dir), MIN_SCORE)


def read_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_label_maps(table(spark, data_dir, "label_maps"))


def category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories(spark, data_dir)


def attach_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    named = det.attach_class_names(filter_detections(spark, data_dir), categories(spark, data_dir))
    return named.select("video_id", "frame_idx", "rank", "slot", "score", "class_id", "class_name", "box")


def stamp_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections(spark, data_dir).select(
        "video_id", "frame_idx", "rank", "detected_at", "score", "class_id", "class_name"
    )


def format_detection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections(spark, data_dir).select("video_id", "frame_idx", "rank", "line")


def write_detection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "detection_log")
    detection_log.write_detection_log(detections(spark, data_dir), path)
    return detection_log.read_log_lines(spark, path)


def read_detection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "read_detection_log")
    detection_log.write_detection_log(detections(spark, data_dir), f"{root}/log")
    parsed, rejected = detection_log.parse_detection_lines(detection_log.read_log_lines(spark, f"{root}/log"))
    rejected.write.mode("overwrite").text(f"{root}/rejected")
    return parsed


def count_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.count_detections(table(spark, data_dir, "video_frames"), detections(spark, data_dir))


def detections_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.detections_by_class(detections(spark, data_dir))


def frame_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.frame_detection_counts(
        table(spark, data_dir, "video_frames"), runs(spark, data_dir), detections(spark, data_dir)
    )


def throughput_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.throughput_stats(table(spark, data_dir, "detector_outputs"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.latency_quantiles(table(spark, data_dir, "detector_outputs"))


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = table(spark, data_dir, "video_frames")
    frm.quarantine_frames(frames, scratch_path(spark, "undecodable_frames"))
    return frm.validate_frames(frames, latest_inference(spark, data_dir))


def run_video_detection_job(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """The whole detection job, writing its outputs under ``out_root``:
    ``detections`` (typed rows), ``log`` (text, replaced), ``counts``, ``throughput`` and
    ``annotated`` (frames with boxes drawn, partitioned by video)."""
    rows = detections(spark, data_dir)
    rows.write.mode("overwrite").parquet(f"{out_root}/detections")
    typed = spark.read.parquet(f"{out_root}/detections")
    detection_log.write_detection_log(typed, f"{out_root}/log")
    det.count_detections(table(spark, data_dir, "video_frames"), typed).write.mode("overwrite").parquet(
        f"{out_root}/counts"
    )
    det.throughput_stats(table(spark, data_dir, "detector_outputs")).write.mode("overwrite").parquet(
        f"{out_root}/throughput"
    )
    annotated = frm.annotate_frames(
        table(spark, data_dir, "video_frames"), runs(spark, data_dir), categories(spark, data_dir)
    )
    frm.write_frames(annotated, f"{out_root}/annotated")
    return typed


def video_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_video_detection_job(spark, data_dir, scratch_path(spark, "video_detection_job"))


def object_appearances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each class of object enters and leaves each video, from the raw detector results.

    Frames without a result are passed over, so an object that stays in view through a lost frame
    keeps one appearance."""
    found = app.appearances(latest_inference(spark, data_dir), detections(spark, data_dir))
    timed = app.with_times(materialize(found, "appearances"), table(spark, data_dir, "video_frames"))
    return timed.select("video_id", "class_id", "class_name", "first_frame", "last_frame", "first_seen", "last_seen",
                        "frames", "detections", "most")


def run_object_tracks_job(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Follow objects from frame to frame, so that one seen in many frames counts once.
    Writes ``tracks`` and the number of tracks of every video (``counts``) under ``out_root``."""
    found = trk.object_tracks(latest_inference(spark, data_dir), detections(spark, data_dir))
    found.write.mode("overwrite").parquet(f"{out_root}/tracks")
    tracks = spark.read.parquet(f"{out_root}/tracks")
    counts = det.count_detections(table(spark, data_dir, "video_frames"), tracks)
    counts.withColumnRenamed("detections", "tracks").write.mode("overwrite").parquet(f"{out_root}/counts")
    return tracks


def object_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_object_tracks_job(spark, data_dir, scratch_path(spark, "object_tracks_job"))


def object_crops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every logged object out of its frame and store the pieces as images labelled by class, from which
    an image classifier can learn."""
    path = scratch_path(spark, "object_crops_job")
    frm.write_cut_objects(frm.cut_objects(table(spark, data_dir, "video_frames"), detections(spark, data_dir)), path)
    return spark.read.parquet(path).select(
        "video_id", "frame_idx", "rank", "class_id", "class_name", "height", "width", "data")


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

LATEST_RUNS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY video_id, frame_idx) AS runs,
           row_number() OVER (PARTITION BY video_id, frame_idx
                              ORDER BY finished_at IS NULL, started_at DESC, finished_at DESC) AS rn
    FROM detector_outputs) r
  WHERE rn = 1 AND finished_at IS NOT NULL)
"""

LATEST_INFERENCE_SQL = LATEST_RUNS_SQL + """
SELECT video_id, frame_idx, started_at, finished_at, num_detections, runs FROM latest
"""

_SLOTS_SQL = LATEST_RUNS_SQL + """,
idx AS (SELECT *, unnest(range(0, len(detection_scores))) AS slot FROM latest),
slots AS (
  SELECT video_id, frame_idx, finished_at, CAST(slot AS INTEGER) AS slot, detection_scores[slot + 1] AS score,
         CAST(detection_classes[slot + 1] AS INTEGER) AS class_id,
         {'ymin': detection_boxes[slot + 1][1], 'xmin': detection_boxes[slot + 1][2],
          'ymax': detection_boxes[slot + 1][3], 'xmax': detection_boxes[slot + 1][4]} AS box
  FROM idx),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY video_id, frame_idx
                                    ORDER BY (score IS NULL OR isnan(score)), score DESC, slot) AS INTEGER) AS rank
  FROM slots),
top AS (SELECT * FROM ranked WHERE rank <= 100),
kept AS (SELECT * FROM top WHERE CAST(score AS DOUBLE) > 0.6 AND NOT isnan(score))
"""

EXPLODE_DETECTIONS_SQL = _SLOTS_SQL + "SELECT video_id, frame_idx, slot, score, class_id, box FROM slots"

TOP_DETECTIONS_SQL = _SLOTS_SQL + "SELECT video_id, frame_idx, rank, slot, score, class_id, box FROM top"

FILTER_DETECTIONS_SQL = _SLOTS_SQL + "SELECT video_id, frame_idx, rank, slot, score, class_id, box FROM kept"

_LABEL_ITEMS_SQL = r"""
WITH stripped AS (
  SELECT path, regexp_replace(content, '("(?:[^"\\]|\\.)*")|#[^\n]*', '\1', 'g') AS text FROM label_maps),
listed AS (
  SELECT path, regexp_extract_all(text, 'item\s*\{((?:[^{}"]|"(?:[^"\\]|\\.)*")*)\}', 1) AS items FROM stripped),
items AS (
  SELECT path, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS body FROM listed),
parsed AS (
  SELECT path, pos,
         CASE WHEN regexp_matches(body, '(?:^|[^A-Za-z0-9_])id\s*:\s*(-?[0-9]+)')
              THEN CAST(regexp_extract(body, '(?:^|[^A-Za-z0-9_])id\s*:\s*(-?[0-9]+)', 1) AS INTEGER) END AS id,
         CASE WHEN regexp_matches(body, '(?:^|[^A-Za-z0-9_])name\s*:\s*"((?:[^"\\]|\\.)*)"')
              THEN regexp_extract(body, '(?:^|[^A-Za-z0-9_])name\s*:\s*"((?:[^"\\]|\\.)*)"', 1) END AS name,
         CASE WHEN regexp_matches(body, '(?:^|[^A-Za-z0-9_])display_name\s*:\s*"((?:[^"\\]|\\.)*)"')
              THEN regexp_extract(body, '(?:^|[^A-Za-z0-9_])display_name\s*:\s*"((?:[^"\\]|\\.)*)"', 1)
              END AS display_name
  FROM items),
categories AS (
  SELECT CAST(id AS INTEGER) AS class_id, arg_min(coalesce(display_name, name), pos) AS class_name
  FROM parsed WHERE path = 'models/detector_v3/objects_label_map.pbtxt' AND id BETWEEN 1 AND 90
  GROUP BY id)
"""

READ_LABEL_MAP_SQL = _LABEL_ITEMS_SQL + "SELECT path, pos, id, name, display_name FROM parsed"

CATEGORY_TABLE_SQL = _LABEL_ITEMS_SQL + "SELECT class_id, class_name FROM categories"

_LOG_SQL = _LABEL_ITEMS_SQL.rstrip() + "," + _SLOTS_SQL.replace("WITH latest AS", "latest AS", 1) + """,
logged AS (
  SELECT k.video_id, k.frame_idx, k.rank, k.slot, k.finished_at AS detected_at, k.score, k.class_id,
         c.class_name, k.box
  FROM kept k LEFT JOIN categories c ON k.class_id = c.class_id),
lined AS (
  SELECT *, strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
            || CASE WHEN epoch_us(detected_at) % 1000000 = 0 THEN ''
                    ELSE '.' || lpad(CAST(epoch_us(detected_at) % 1000000 AS VARCHAR), 6, '0') END
            || ',' || CAST(score AS VARCHAR) || ',' || CAST(class_id AS VARCHAR) || ',' || coalesce(class_name, '')
            AS line
  FROM logged)
"""

ATTACH_CLASS_NAMES_SQL = _LOG_SQL + """
SELECT video_id, frame_idx, rank, slot, score, class_id, class_name, box FROM logged
"""

STAMP_DETECTIONS_SQL = _LOG_SQL + """
SELECT video_id, frame_idx, rank, detected_at, score, class_id, class_name FROM logged
"""

FORMAT_DETECTION_LINES_SQL = _LOG_SQL + "SELECT video_id, frame_idx, rank, line FROM lined"

WRITE_DETECTION_LOG_SQL = _LOG_SQL + "SELECT line FROM lined"

READ_DETECTION_LOG_SQL = _LOG_SQL + "SELECT detected_at, score, class_id, class_name FROM lined"

VIDEO_DETECTION_JOB_SQL = _LOG_SQL + """
SELECT video_id, frame_idx, rank, slot, detected_at, score, class_id, class_name, box, line FROM lined
"""

COUNT_DETECTIONS_SQL = _LOG_SQL + """
SELECT v.video_id, coalesce(count(l.video_id), 0) AS detections
FROM (SELECT DISTINCT video_id FROM video_frames) v LEFT JOIN lined l ON v.video_id = l.video_id
GROUP BY v.video_id
"""

DETECTIONS_BY_CLASS_SQL = _LOG_SQL + """
SELECT video_id, class_id, max(class_name) AS class_name, count(*) AS detections,
       count(DISTINCT frame_idx) AS frames, max(score) AS best_score
FROM lined GROUP BY video_id, class_id
"""

FRAME_DETECTION_COUNTS_SQL = _LOG_SQL + """,
frames AS (SELECT DISTINCT video_id, frame_idx FROM video_frames),
per_frame AS (SELECT video_id, frame_idx, count(*) AS n FROM lined GROUP BY ALL)
SELECT f.video_id, f.frame_idx, l.video_id IS NOT NULL AS inferred, coalesce(p.n, 0) AS detections
FROM frames f
LEFT JOIN latest l ON f.video_id = l.video_id AND f.frame_idx = l.frame_idx
LEFT JOIN per_frame p ON f.video_id = p.video_id AND f.frame_idx = p.frame_idx
"""

THROUGHPUT_STATS_SQL = """
WITH runs AS (SELECT * FROM detector_outputs WHERE finished_at IS NOT NULL),
agg AS (
  SELECT video_id, count(*) AS runs, count(DISTINCT frame_idx) AS frames, min(started_at) AS first_start,
         max(finished_at) AS last_finish, avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_latency_s
  FROM runs GROUP BY video_id)
SELECT video_id, runs, frames, first_start, last_finish,
       (epoch_us(last_finish) - epoch_us(first_start)) / 1e6 AS elapsed_s, mean_latency_s,
       CASE WHEN epoch_us(last_finish) > epoch_us(first_start)
            THEN runs / ((epoch_us(last_finish) - epoch_us(first_start)) / 1e6) END AS fps
FROM agg
"""

VALIDATE_FRAMES_SQL = LATEST_RUNS_SQL + """,
f AS (
  SELECT video_id, frame_idx, count(*) AS c,
         bool_or(coalesce(image.height = -1
                          OR octet_length(image.data) <> image.height * image.width * image."nChannels", true)) AS bad,
         min(captured_at) AS first_c, max(captured_at) AS last_c
  FROM video_frames GROUP BY ALL),
j AS (SELECT f.*, l.video_id IS NOT NULL AS inferred
      FROM f LEFT JOIN latest l ON f.video_id = l.video_id AND f.frame_idx = l.frame_idx)
SELECT video_id, sum(c) AS rows, count(*) AS frames, sum(c) - count(*) AS extra_copies,
       count(*) FILTER (WHERE bad) AS undecodable, count(*) FILTER (WHERE inferred) AS inferred,
       count(*) FILTER (WHERE NOT bad AND NOT inferred) AS uninferred,
       min(first_c) AS first_capture, max(last_c) AS last_capture
FROM j GROUP BY video_id
"""

OBJECT_APPEARANCES_JOB_SQL = _LOG_SQL + """,
places AS (SELECT video_id, frame_idx, row_number() OVER (PARTITION BY video_id ORDER BY frame_idx) AS place FROM latest),
shown AS (SELECT video_id, class_id, frame_idx, max(class_name) AS class_name, count(*) AS n FROM logged GROUP BY ALL),
runs AS (
  SELECT s.*, p.place - row_number() OVER (PARTITION BY s.video_id, s.class_id ORDER BY p.place) AS run
  FROM shown s JOIN places p ON s.video_id = p.video_id AND s.frame_idx = p.frame_idx),
found AS (
  SELECT video_id, class_id, max(class_name) AS class_name, min(frame_idx) AS first_frame, max(frame_idx) AS last_frame,
         count(*) AS frames, sum(n) AS detections, max(n) AS most
  FROM runs GROUP BY video_id, class_id, run),
times AS (SELECT video_id, frame_idx, min(captured_at) AS at FROM video_frames GROUP BY ALL)
SELECT f.video_id, f.class_id, f.class_name, f.first_frame, f.last_frame, a.at AS first_seen, b.at AS last_seen,
       f.frames, f.detections, f.most
FROM found f
LEFT JOIN times a ON f.video_id = a.video_id AND f.first_frame = a.frame_idx
LEFT JOIN times b ON f.video_id = b.video_id AND f.last_frame = b.frame_idx
"""
