"""Linear text classifiers: labelled samples, hashed character n-grams and their training."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int, seed: int = 11) -> DataFrame:
    """About ``per_label`` rows of each label, drawn by a seeded hash of ``key``; all of a rare label.

    The number of labels must be small: their counts pass through the driver.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for value, n in counts.items():
        wanted |= (F.col(label) == F.lit(value)) & (draw < F.lit(min(1.0, per_label / n)))
    return rows.where(wanted)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str,
                   per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """``(text, label)`` of a labelled sample, label 1 or 0, and how many rows of ``labels`` have each.

    The sample is drawn from the labels, so its bounded ids are sent to the documents, not the reverse.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(id_col).alias("__id"), F.expr(f"int({label} = 1)").alias("label"))
    totals = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    sample = F.broadcast(labelled_sample(known, "label", "__id", per_label))
    return docs.join(sample, docs[id_col] == sample["__id"]).select(docs[text_col].alias("text"), "label"), totals


def ngrams(text: bytes, sizes: Sequence[int], bits: int) -> np.ndarray:
    """Hashes below ``2**bits`` of all byte n-grams of the given sizes (at most 8), repeats included."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    out = []
    code = np.zeros(len(data), np.uint64)
    for n in range(1, max(sizes) + 1):
        if len(data) < n:
            break
        code = (code[: len(data) - n + 1] << np.uint64(8)) | data[n - 1:]
        if n in sizes:
            out.append(((code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits))
    return np.concatenate(out).astype(np.int64) if out else np.zeros(0, np.int64)


def fit(x: np.ndarray, y: np.ndarray, loss: str, penalty: float = 1e-4, steps: int = 300,
        weight: np.ndarray | None = None) -> np.ndarray:
    """Weights and, last, the intercept of a linear model for labels -1 and 1.

    ``loss`` is ``"hinge"`` (squared hinge: a support vector machine) or ``"logistic"``. Accelerated
    gradient steps over the whole sample, so that the same rows give the same model.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = np.ones(len(x), x.dtype) if weight is None else weight.astype(x.dtype)
    weight = weight / weight.sum()
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        scale = float(np.linalg.norm(v)) or 1.0
        v /= scale
    rate = 1.0 / ((2.0 if loss == "hinge" else 0.25) * scale * 1.1 + penalty)
    w = np.zeros(x.shape[1], x.dtype)
    ahead, t = w, 1.0
    for _ in range(steps):
        margin = y * (x @ ahead)
        if loss == "hinge":
            slope = -2 * y * np.maximum(0, 1 - margin)
        else:
            slope = -y / (1 + np.exp(np.clip(margin, -30, 30)))
        new = ahead - rate * (x.T @ (weight * slope) + penalty * ahead)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, w = new + (before - 1) / t * (new - w), new
    return w


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
