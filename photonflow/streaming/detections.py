"""Streaming detection: detector results as they arrive, to a replay-safe detection log.

Every frame has one winning (latest delivered) run, and belongs to the part named
after the micro-batch that brought it.  A batch

1. reduces its rows to one delivered run per frame (one pass, persisted),
2. compares them with the stored winners of its videos (key columns only),
3. writes its own part, and new versions of the parts that lose frames to it
   (a retry with a later start): runs, typed detections, log lines and frames,
4. adds the differences to its videos' counts,
5. merges parts once there are ``merge_parts`` of a size, so that their number grows with the logarithm
   of the number of batches,
6. publishes all of it with one manifest.

A stop before the last step changes nothing that readers see, and a repeated batch
starts from the state before it, so a frame's result is always held exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photonflow.operators import detections as det
from photonflow.operators import frames as frm
from photonflow.schemas import DETECTOR_OUTPUTS
from photonflow.sources.snapshots import Update, current_paths

FRAME = det.FRAME
RUN_COLS = FRAME + det.RUN_FIELDS


def detector_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Detector results arriving as Parquet files in ``landing``; intake bounded per micro-batch."""
    return (
        spark.readStream.schema(DETECTOR_OUTPUTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def _tally(rows: DataFrame, frames: int, detections: int) -> DataFrame:
    """A count difference for each row's video."""
    return rows.select("video_id", F.lit(frames).cast("long").alias("frames"), F.lit(detections).cast("long").alias("detections"))


class DetectionSink:
    """``foreachBatch`` sink writing state and outputs under ``root``, which serves one stream.

    Outputs: ``detections`` (typed rows with ``line``), ``log`` (text), ``frames`` (each frame
    stored once, when a video frame table is given; redrawn after a retry when annotated), and
    ``counts`` (per-video counts updated by each batch).
    """

    def __init__(self, root: str, categories: DataFrame, frames: DataFrame | None = None,
                 annotate: bool = False, top_k: int = 100, min_score: float = 0.6, merge_parts: int = 8):
        self.root = root.rstrip("/")
        self.categories = categories
        self.frames = frames
        self.annotate = annotate
        self.top_k = top_k
        self.min_score = min_score
        self.merge_parts = merge_parts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs = det.latest_runs(batch).select(*RUN_COLS).persist()
        videos = batch.select("video_id").distinct().persist()
        try:
            self._apply(spark, runs, videos, batch_id)
        finally:
            runs.unpersist()
            videos.unpersist()

    def _apply(self, spark: SparkSession, runs: DataFrame, videos: DataFrame, batch_id: int) -> None:
        update = Update(spark, self.root, batch_id)
        part = str(batch_id)
        # The batch's videos: a list bounded by one micro-batch's intake. Filters on it are pushed into
        # the Parquet scans, and files sorted by frame key let row-group statistics skip other videos.
        in_batch = F.col("video_id").isin([r[0] for r in videos.collect()])
        winners, first_seen, beaten, losers = runs, runs.select(*FRAME), None, []
        if stored := update.paths("runs"):
            old = spark.read.parquet(*stored.values()).where(in_batch).select(
                *FRAME, F.struct("started_at", "finished_at").alias("__old"), F.col("part").alias("__part"),
            )
            joined = runs.join(old, FRAME, "left").checkpoint()
            newer = F.col("__part").isNull() | (F.struct("started_at", "finished_at") > F.col("__old"))
            winners = joined.where(newer).select(*RUN_COLS)
            first_seen = joined.where("__part is null").select(*FRAME)
            replaced = joined.where(newer & F.col("__part").isNotNull())
            beaten = replaced.select(*FRAME)
            losers = sorted(r[0] for r in replaced.select("__part").distinct().collect())

        changes = [_tally(videos, 0, 0), _tally(first_seen, 1, 0)]
        for loser in losers:
            lost = spark.read.parquet(update.paths("detections")[loser]).join(beaten, FRAME, "left_semi")
            changes.append(_tally(lost, 0, -1))
            for name in ("runs", "detections", "frames"):
                if name != "frames" or (self.frames is not None and self.annotate):
                    rest = spark.read.parquet(update.paths(name)[loser]).join(beaten, FRAME, "left_anti")
                    rest.sortWithinPartitions(*FRAME).write.mode("overwrite").parquet(update.replace(name, loser))
            self._write_log(spark, update, loser)

        winners.withColumn("part", F.lit(part)).sortWithinPartitions(*FRAME).write.mode("overwrite").parquet(
            update.replace("runs", part)
        )
        found = det.detection_log(winners, self.categories, self.top_k, self.min_score)
        found.sortWithinPartitions(*FRAME).write.mode("overwrite").parquet(update.replace("detections", part))
        self._write_log(spark, update, part)
        changes.append(_tally(spark.read.parquet(update.paths("detections")[part]), 0, 1))

        if self.frames is not None:
            wanted = winners.select(*FRAME) if self.annotate else first_seen
            images = self.frames.where(in_batch & frm.decodable()).join(wanted, FRAME, "left_semi").dropDuplicates(FRAME)
            if self.annotate:
                images = frm.annotate_frames(images, winners, self.categories)
            images.sortWithinPartitions(*FRAME).write.mode("overwrite").parquet(update.replace("frames", part))

        if counted := update.paths("counts"):
            changes.append(_latest_counts(spark.read.parquet(*counted.values()).where(in_batch)))
        counts = changes[0]
        for change in changes[1:]:
            counts = counts.union(change)
        counts.groupBy("video_id").agg(
            F.sum("frames").alias("frames"), F.sum("detections").alias("detections")
        ).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(update.replace("counts", part))
        self._merge(spark, update, batch_id)
        update.publish()

    def _merge(self, spark: SparkSession, update: Update, batch_id: int) -> None:
        """Join parts that have been merged equally often, so have about the same size."""
        times = 0
        while len(small := [p for p in update.paths("runs") if _merges(p) == times]) >= self.merge_parts:
            times += 1
            merged = f"{batch_id}.{times}"
            for name in ("runs", "detections", "frames", "counts"):
                paths = update.paths(name)
                if held := [paths[p] for p in small if p in paths]:
                    rows = spark.read.parquet(*held)
                    if name == "runs":
                        rows = rows.withColumn("part", F.lit(merged))
                    rows = _newest_counts(rows) if name == "counts" else rows.sortWithinPartitions(*FRAME)
                    rows.write.mode("overwrite").parquet(update.replace(name, merged))
            self._write_log(spark, update, merged)
            for name in ("runs", "detections", "frames", "counts", "log"):
                update.leave_out(name, small)

    @staticmethod
    def _write_log(spark: SparkSession, update: Update, part: str) -> None:
        lines = spark.read.parquet(update.paths("detections")[part]).select(F.col("line").alias("value"))
        lines.write.mode("overwrite").text(update.replace("log", part))


def _merges(part: str) -> int:
    """How often a part has been merged: its name is a batch, then this number if there is one."""
    return int(part.partition(".")[2] or 0)


def _newest_counts(counts: DataFrame) -> DataFrame:
    latest = F.max(F.struct("batch_id", "frames", "detections")).alias("__c")
    return counts.groupBy("video_id").agg(latest).select("video_id", "__c.frames", "__c.detections", "__c.batch_id")


def _latest_counts(counts: DataFrame) -> DataFrame:
    return _newest_counts(counts).drop("batch_id")


def start_detection_stream(stream: DataFrame, sink: DetectionSink, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_detections(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(*current_paths(spark, root, "detections"))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.text(current_paths(spark, root, "log")).select(F.col("value").alias("line"))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest emitted count row of every video."""
    return _latest_counts(spark.read.parquet(*current_paths(spark, root, "counts")))


def read_stored_frames(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(*current_paths(spark, root, "frames"))
