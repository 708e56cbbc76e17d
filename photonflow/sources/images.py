"""Decoding image bytes held in a table into Spark's image columns."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from photonflow.functions.png import decode_pngs

_DECODED = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("decoded", T.BooleanType()),
]


#: Files are decoded together up to so many bytes; a larger file is decoded alone.
_PORTION_BYTES = 4 << 20


def _portions(batch: pa.RecordBatch, content: int):
    """Cut a batch so that the files of each part are small enough to be decoded together."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(batch.column(content)).to_pylist()):
        if i > start and held + (size or 0) > _PORTION_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if batch.num_rows > start:
        yield batch.slice(start)


def decode_images(df: DataFrame, keep: Sequence[str], content: str = "content") -> DataFrame:
    """Decode ``content`` per row (Arrow batches on executors), keeping the ``keep`` columns.

    Undecodable rows get ``decoded = false``, height/width/nChannels/mode -1 and empty data,
    as Spark's image source reports them.
    """
    keep = list(keep)
    src = df.select(*keep, content)
    out_struct = T.StructType([src.schema[c] for c in keep] + _DECODED)

    def run(batches):
        for batch in (part for whole in batches for part in _portions(whole, len(keep))):
            images = decode_pngs(batch.column(len(keep)).to_pylist())
            values = zip(*(image or (-1, -1, -1, -1, b"") for image in images))
            cols = [pa.array(v, t) for v, t in zip(values, (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))]
            cols = [batch.column(i) for i in range(len(keep))] + cols + [pa.array([image is not None for image in images])]
            yield pa.RecordBatch.from_arrays(cols, names=keep + [f.name for f in _DECODED])

    return src.mapInArrow(run, out_struct)


def read_image_folder(spark: SparkSession, path: str, drop_invalid: bool = True) -> DataFrame:
    """Spark's own image source over files on storage (``image.origin`` is the file URI)."""
    return spark.read.format("image").option("dropInvalid", drop_invalid).load(path)


def as_image_struct(df: DataFrame, origin: str = "path") -> DataFrame:
    """Pack decoded columns into the ``image`` struct of Spark's image schema."""
    return df.withColumn(
        "image",
        F.struct(F.col(origin).alias("origin"), "height", "width", "nChannels", "mode", "data"),
    )
