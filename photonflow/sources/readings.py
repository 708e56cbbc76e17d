"""Raw irradiance readings: declared-schema load with a quarantine of rows that break it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photonflow.schemas import READINGS

REQUIRED = ("site_id", "cmi_ts", "received_at")


def load_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read readings with the declared schema (no inference); columns are cast to it."""
    raw = spark.read.format(fmt).load(path) if fmt != "csv" else spark.read.schema(READINGS).csv(path, header=True)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in READINGS.fields])


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): rows missing a key field go to quarantine; together they hold every row."""
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return raw.filter(ok), raw.filter(~ok)


def read_readings(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid readings; when ``quarantine_path`` is given, rows breaking the schema are written there."""
    valid, bad = split_valid(load_readings(spark, path))
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
    return valid
