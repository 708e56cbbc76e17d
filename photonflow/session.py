"""Session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  Only a single-machine (``local``)
session without that setting falls back to a folder of its own machine; on a
cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "photonflow", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume (UTC clock, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_fallback() -> str:
    return os.path.join(tempfile.gettempdir(), "photonflow-checkpoints")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    local = _local_fallback()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that persist intermediate results need a shared folder"
            )
        # A single-machine session has no shared storage to name: use this machine's own folder,
        # the same for every session, so saved models are found again by later sessions.
        os.makedirs(local, exist_ok=True)
        spark.sparkContext.setCheckpointDir("file://" + local)
        root = "file://" + local
    if root.replace("file://", "file:").startswith("file:" + local):
        # Spark adds a per-context folder below the checkpoint dir; our own paths use the base.
        root = "file://" + local
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/photonflow/{name}/{uuid.uuid4().hex}"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; text formats and parsing assume it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage and lets several downstream branches read one computed result instead of
    recomputing it (Spark does not reuse shuffles across differently pruned branches).
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
