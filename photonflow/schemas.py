"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("cmi_ts", T.TimestampType()),
        T.StructField("cmi", T.DoubleType()),
        T.StructField("ghi", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

IMAGE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

BOX = T.StructType(
    [
        T.StructField("ymin", T.FloatType()),
        T.StructField("xmin", T.FloatType()),
        T.StructField("ymax", T.FloatType()),
        T.StructField("xmax", T.FloatType()),
    ]
)

DETECTION = T.StructType(
    [
        T.StructField("score", T.FloatType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("box", BOX),
    ]
)

DETECTOR_OUTPUTS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("frame_idx", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("num_detections", T.FloatType()),
        T.StructField("detection_scores", T.ArrayType(T.FloatType())),
        T.StructField("detection_classes", T.ArrayType(T.FloatType())),
        T.StructField("detection_boxes", T.ArrayType(T.ArrayType(T.FloatType()))),
    ]
)

VIDEO_FRAMES = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("frame_idx", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("image", IMAGE),
    ]
)

LABEL_MAPS = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.StringType())])
