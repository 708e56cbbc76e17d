"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photonflow.llm.linear import fit, labelled_texts, ngrams, sigmoid
from photonflow.session import materialize

BITS = 20
SIZES = (4, 6)
ROWS_PER_LABEL = 6_000
N_FEATURES = 1_500
THRESHOLD = 0.3


def _grams(text: str | None) -> np.ndarray:
    return ngrams(f" {' '.join(text.lower().split())} ".encode(), SIZES, BITS) if text else np.zeros(0, np.int64)


@dataclass
class ToxicityModel:
    """``weights`` has an entry for each hashed n-gram, zero for those that tell nothing."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        grams = _grams(text)
        found = np.unique(grams[self.weights[grams] != 0])
        return float(sigmoid(self.weights[found].sum() + self.intercept))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", rows_per_label: int = ROWS_PER_LABEL, n_features: int = N_FEATURES) -> ToxicityModel:
    """Fit on about ``rows_per_label`` rows of each label (1 is toxic).

    Every n-gram's log-count ratio compares the share of toxic documents that hold it with the share of
    the others. The ``n_features`` n-grams whose ratios stand out most from chance, scaled by these
    ratios, are the features of a logistic model. Without rows of both labels, all scores are the
    share of toxic rows.
    """
    found, totals = labelled_texts(docs, labels, label_col, id_col, text_col, rows_per_label)
    sample = materialize(found, "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros((2, 1 << BITS), np.int64), np.zeros((2, 1), np.int64)
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic][np.unique(_grams(text))] += 1
                n[toxic] += 1
        at = np.flatnonzero(seen.any(axis=0))
        # The numbers of documents stand under -1.
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at]), *(pa.array(c) for c in np.hstack([n, seen[:, at]]))],
                                         ["at", "other", "toxic"])

    parts = sample.coalesce(4).mapInArrow(count, "at long, other long, toxic long").groupBy("at").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    held = parts.where("at < 0 or other + toxic >= 3").toArrow()
    at, *counts = (held.column(c).to_numpy() for c in ("at", "other", "toxic"))
    seen, n = np.zeros((2, 1 << BITS)), np.zeros(2)
    for label, found in enumerate(counts):
        seen[label][at[at >= 0]] = found[at >= 0]
        n[label] = found[at < 0].sum()
    if not n.all():
        share = (n[1] + 0.01) / (n.sum() + 1)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    ratio = np.log((seen[1] + 1) / (n[1] + 2)) - np.log((seen[0] + 1) / (n[0] + 2))
    spread = np.sqrt(1 / (seen[1] + 1) + 1 / (seen[0] + 1))
    chosen = np.sort(np.argsort(-np.abs(ratio) / spread, kind="stable")[:n_features])
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [np.unique(place[_grams(t)]) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([a[a >= 0].astype(np.int32).tobytes() for a in at], pa.binary())], ["label", "at"]
            )

    found = sorted((r[0], bytes(r[1])) for r in sample.mapInArrow(describe, "label int, at binary").collect())
    x = np.zeros((len(found), len(chosen)), np.float32)
    for row, (_, at) in zip(x, found):
        row[np.frombuffer(at, np.int32)] = 1
    x *= ratio[chosen].astype(np.float32)
    toxic = np.array([t for t, _ in found])
    share = np.where(toxic == 1, totals[1] / n[1], totals[0] / n[0])
    w = fit(x, np.where(toxic == 1, 1, -1).astype(np.float32), "logistic", penalty=1e-3, weight=share)
    weights = np.zeros(1 << BITS, np.float32)
    weights[chosen] = w[:-1] * ratio[chosen]
    return ToxicityModel(weights, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``, over whole texts.

    The score is the estimated chance that the text is toxic; null and empty texts get the score of a
    text without any telling n-gram. ``predicted`` is 1 from ``threshold`` on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
