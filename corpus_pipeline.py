"""From raw documents to a training mix: quality, near-duplicates, test items, secrets, source weights.

Each stage takes ``(spark, docs, sf_dir)``, with the other tables in ``sf_dir``, and returns the
documents it keeps; the last one adds how often each is to be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from photonflow.llm import contamination, mixing, quality, secrets, simhash
from photonflow.session import scratch_path
from photonflow.sources.tables import table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their text, site and section speak for."""
    return quality.keep_good(docs, quality.train_quality_model(docs, table(spark, sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their text."""
    return secrets.mask_secrets(docs, secrets.train_secret_model(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the final mix, with the number of copies of each."""
    return mixing.take_mix(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_test_items),
    ("secret scans", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder and reading it again."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
