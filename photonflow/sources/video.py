"""Video files to one row per frame, many files in parallel.

Files arrive as a binary-file table (``path``, ``content``) of video segments
named ``<video_id>/<first_frame_idx>.<ext>``.  Uncompressed streams of
fixed-size frames (for example raw BGR24) are sliced in the JVM with
``substring`` over the bytes, with no Python; other codecs take a
user-supplied ``decoder(bytes) -> [(height, width, channels, pixels), ...]``
run in Arrow batches.  A segment is bounded by the 2 GB binary limit of a row,
so long videos arrive as several segments and decode in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photonflow.schemas import IMAGE

MODE_BGR = 16


def _segment_keys(path: str = "path"):
    parts = F.split(F.col(path), "/")
    video_id = F.element_at(parts, -2)
    first = F.regexp_extract(F.element_at(parts, -1), r"^([0-9]+)", 1).cast("long")
    return video_id, first


def decode_raw_segments(files: DataFrame, width: int, height: int, channels: int = 3, mode: int = MODE_BGR) -> DataFrame:
    """Slice uncompressed segments into frames: ``video_id, frame_idx, image``.

    Frame ``i`` of a segment gets ``frame_idx = first_frame_idx + i``.  ``partial_frames`` lists
    the segments that end in a partial frame, which is no frame here.
    """
    size = width * height * channels
    video_id, first = _segment_keys()
    n = F.floor(F.octet_length("content") / F.lit(size)).cast("int")
    frames = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.substring(F.col("content"), i * size + 1, size),
    )
    segs = files.select(
        "path", video_id.alias("video_id"), first.alias("first"),
        F.when(n > 0, frames).otherwise(F.array().cast("array<binary>")).alias("frames"),
    )
    out = segs.select("path", "video_id", "first", F.posexplode("frames").alias("i", "data"))
    return out.select(
        "video_id",
        (F.col("first") + F.col("i")).alias("frame_idx"),
        F.struct(
            F.col("path").alias("origin"), F.lit(height).alias("height"), F.lit(width).alias("width"),
            F.lit(channels).alias("nChannels"), F.lit(mode).alias("mode"), F.col("data"),
        ).alias("image"),
    )


def partial_frames(files: DataFrame, width: int, height: int, channels: int = 3) -> DataFrame:
    """``(path, left_over)``: segments whose size is no whole number of frames, with the bytes left over."""
    left = (F.octet_length("content") % F.lit(width * height * channels)).cast("long")
    return files.select("path", left.alias("left_over")).filter("left_over > 0")


def decode_video_files(files: DataFrame, decoder: Callable) -> DataFrame:
    """Decode segments with ``decoder(content) -> [(h, w, c, pixels), ...]`` on executors."""
    video_id, first = _segment_keys()
    src = files.select("path", video_id.alias("video_id"), first.alias("first"), "content")
    schema = T.StructType([
        T.StructField("video_id", T.StringType()), T.StructField("frame_idx", T.LongType()),
        T.StructField("image", IMAGE),
    ])
    image_type = pa.struct([("origin", pa.string()), ("height", pa.int32()), ("width", pa.int32()),
                            ("nChannels", pa.int32()), ("mode", pa.int32()), ("data", pa.binary())])

    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            vids, idxs, imgs = [], [], []
            for path, vid, start, content in zip(cols["path"], cols["video_id"], cols["first"], cols["content"]):
                for i, (h, w, c, px) in enumerate(decoder(content)):
                    vids.append(vid)
                    idxs.append((start or 0) + i)
                    imgs.append({"origin": path, "height": h, "width": w, "nChannels": c,
                                 "mode": {1: 0, 3: 16, 4: 24}.get(c, -1), "data": bytes(px)})
            yield pa.RecordBatch.from_arrays(
                [pa.array(vids, pa.string()), pa.array(idxs, pa.int64()), pa.array(imgs, image_type)],
                names=["video_id", "frame_idx", "image"],
            )

    return src.mapInArrow(run, schema)
