"""Streaming merge of raw readings into the upsertable series table.

Each micro-batch is upserted with the latest-version rule; the rule is
idempotent and order-independent, so a replayed batch after a restart changes
nothing and the final table equals the batch deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from photonflow.schemas import READINGS
from photonflow.sources.readings import split_valid
from photonflow.sources.series_table import merge_readings


def readings_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw readings arriving as Parquet files in ``landing``, read with the declared schema."""
    return spark.readStream.schema(READINGS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)


def start_readings_merge(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                         quarantine_path: str | None = None):
    """Upsert every micro-batch into the series table at ``table_path``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid, bad = split_valid(batch)
        if quarantine_path:
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        merge_readings(spark, valid, table_path)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
