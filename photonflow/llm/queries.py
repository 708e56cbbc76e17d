"""One function per job over the shared tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from photonflow.llm import (
    contamination, language, line_rules, mixing, quality, ranked_search, repeats, secrets, shingle_join, simhash, toxicity,
)
from photonflow.sources.tables import table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document."""
    return contamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and verdict under the line rules."""
    return line_rules.clean_lines(table(spark, data_dir, "documents")).drop("clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix by source weight takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier in the corpus."""
    return repeats.remove_repeats(table(spark, data_dir, "documents")).drop("kept")


def _held_out() -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~_held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(docs, table(spark, data_dir, "labels").where(~_held_out()))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, given its text, its source and the source's language section."""
    docs = table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality_model(docs, table(spark, data_dir, "labels")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in documents, with the chance that each is one."""
    docs = table(spark, data_dir, "documents")
    return secrets.find_secrets(docs, secrets.train_secret_model(docs))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of word shingles and its group of documents with mostly the same ones."""
    return shingle_join.similar_documents(table(spark, data_dir, "documents"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
