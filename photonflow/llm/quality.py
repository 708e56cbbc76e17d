"""Document quality by empirical Bayes: evidence in the text, and posteriors of its site and section."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from photonflow.llm.linear import fit, labelled_texts, sigmoid
from photonflow.session import materialize

ROWS_PER_LABEL = 5_000
MIN_SCORE = 0.5
#: Site and section tables of at most this many rows are broadcast.
BROADCAST_ROWS = 100_000
_UPPER, _DIGIT, _MARK, _BAR, _STOP = range(1, 6)
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91], _KINDS[48:58] = _UPPER, _DIGIT
_KINDS[list(b"#$%&*<>!@^~_=+\\/{}[]")], _KINDS[ord("|")], _KINDS[list(b".,;:?'\"()-")] = _MARK, _BAR, _STOP


def features(text: str | None) -> list[float] | None:
    """Shares of kinds of characters and of repeated words; None for a text without words."""
    data = text.encode() if text else b""
    words = data.lower().split()
    if not words:
        return None
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=6) / len(data)
    twice = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    return [*np.minimum(kinds[1:] * 10, 3), 2 * twice, len(set(words)) / len(words), np.log(len(words)) / 10]


@dataclass
class QualityModel:
    """Logistic weights over the text's features, and the share of good documents it learned from."""

    weights: np.ndarray | None
    base: float

    def score(self, text: str | None) -> float:
        x = features(text)
        if x is None or self.weights is None:
            return self.base
        return float(sigmoid(np.dot(x, self.weights[:-1]) + self.weights[-1]))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", rows_per_label: int = ROWS_PER_LABEL) -> QualityModel:
    """Fit on about ``rows_per_label`` rows of each label (1 is good); without both, every score is their share."""
    rows, totals = labelled_texts(docs, labels, label_col, id_col, text_col, rows_per_label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(x, y) for text, y in zip(*(c.to_pylist() for c in batch.columns)) if (x := features(text))]
            x, y = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.int32())], ["x", "y"])

    found = sorted((r[1], r[0]) for r in rows.mapInArrow(run, "x array<double>, y int").collect())
    base = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    y = np.array([r[0] for r in found])
    if len(set(y)) < 2:
        return QualityModel(None, base)
    share = np.where(y == 1, base / (y == 1).sum(), (1 - base) / (y == 0).sum())
    x = np.array([r[1] for r in found])
    return QualityModel(fit(x, np.where(y == 1, 1.0, -1.0), "logistic", penalty=1e-5, steps=3000, weight=share), base)


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a level counts for, from how far its groups' means are spread."""
    r = groups.agg(F.sum("n"), F.count(F.lit(1)), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2))).first()
    if not r[0] or r[1] < 2:
        return 10.0
    noise = mean * (1 - mean)
    spread = max(r[2] / r[0] - noise * (r[1] - 1) / r[0], 1e-6)
    return float(min(max(noise / spread, 1.0), 10_000.0))


def _posteriors(scores: DataFrame):
    """Totals by site and by section of a site, the overall mean, and how strongly each level is shrunk."""
    sections = materialize(
        scores.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total")), "sections"
    )
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    n, total = sections.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else 0.5
    known = sections.join(sites.select(F.col("site").alias("__site"), F.col("n").alias("site_n"),
                                       F.col("total").alias("site_total")), F.col("site").eqNullSafe(F.col("__site")))
    known = known.select(F.col("site").alias("__site"), F.col("section").alias("__section"), F.col("n").alias("__n"),
                         F.col("total").alias("__total"), F.col("site_n").alias("__site_n"),
                         F.col("site_total").alias("__site_total"))
    small = sections.count() <= BROADCAST_ROWS
    return F.broadcast(known) if small else known, mean, _strength(sites, mean), _strength(sections, mean)


def _with_score(rows: DataFrame, known: DataFrame, mean: float, by_site: float, by_section: float,
                site: Column, section: Column) -> DataFrame:
    """Combine each row's ``__evidence`` with its groups' posteriors, which leave the row itself out."""
    own = F.col("__evidence")
    of_site = (F.col("__site_total") - own + by_site * mean) / (F.col("__site_n") - 1 + by_site)
    of_section = (F.col("__total") - own + by_section * of_site) / (F.col("__n") - 1 + by_section)
    odds = _logit(own) + _logit(of_section) - _logit(F.lit(mean))
    joined = rows.join(known, site.eqNullSafe(F.col("__site")) & section.eqNullSafe(F.col("__section")), "left")
    return joined.withColumn("__score", 1 / (1 + F.exp(-odds)))


def _evidence(rows: DataFrame, model: QualityModel, text_col: str) -> DataFrame:
    """``rows`` with the text's own score added as ``__evidence``."""
    at = rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "__evidence"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("__evidence", DoubleType())]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  site_col: str = "source", section_col: str = "lang") -> DataFrame:
    """``(doc_id, evidence, score, good)`` for every row of ``docs``.

    ``evidence`` is what the text alone says. A section's share of good documents is shrunk towards its
    site's, and a site's towards the overall one, the more the fewer documents they have; the result
    shifts the odds of each of its documents. Null sites and sections form groups of their own. A null
    or wordless text says nothing, so its groups decide.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(site_col).alias("site"), F.col(section_col).alias("section"))
    scores = materialize(_evidence(rows, model, "text").drop("text"), "quality")
    found = _with_score(scores, *_posteriors(scores.withColumnRenamed("__evidence", "evidence")), F.col("site"), F.col("section"))
    return found.select("doc_id", F.col("__evidence").alias("evidence"), F.col("__score").alias("score"),
                        (F.col("__score") >= MIN_SCORE).alias("good"))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", site_col: str = "source",
              section_col: str = "lang", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, with all their columns.

    Texts are read twice, once for the groups' totals and once for the verdict, instead of being shuffled.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(site_col).alias("site"), F.col(section_col).alias("section"))
    scores = _evidence(rows, model, "text").select("site", "section", F.col("__evidence").alias("evidence"))
    found = _with_score(_evidence(docs, model, text_col), *_posteriors(scores), F.col(site_col), F.col(section_col))
    return found.where(F.col("__score") >= min_score).select(docs.columns)
