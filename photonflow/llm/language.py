"""Language identification in two steps: the family first, then the languages within it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photonflow.llm.linear import fit, labelled_sample, ngrams, sigmoid

BITS = 12
SIZES = (1, 2, 3)
ROWS_PER_LANGUAGE = 1_000
UNKNOWN = "und"
#: Families of common written languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
_OTHER = re.compile(r"[\W\d_]+")


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def features(text: str | None) -> np.ndarray | None:
    """Length-normalized counts of hashed letter n-grams, or None for a text without letters."""
    letters = _OTHER.sub(" ", text.lower()).strip() if text else ""
    if not any(map(str.isalpha, letters)):
        return None
    counts = np.sqrt(np.bincount(ngrams(f" {letters} ".encode(), SIZES, BITS), minlength=1 << BITS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


@dataclass
class LanguageModel:
    """Linear support vector machines: one for each family against the rest, and one for each pair of
    languages within a family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: dict[str, np.ndarray] = field(default_factory=dict)
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    @staticmethod
    def train(x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        model = LanguageModel()
        for lang in sorted(set(langs)):
            model.families.setdefault(family_of(lang), []).append(lang)
        of = np.array([family_of(v) for v in langs])
        if len(model.families) > 1:
            for name in model.families:
                y = np.where(of == name, 1, -1).astype(np.float32)
                share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
                model.family_weights[name] = fit(x, y, "hinge", weight=share)
        for members in model.families.values():
            for a, b in combinations(members, 2):
                rows = np.isin(langs, [a, b])
                y = np.where(langs[rows] == a, 1, -1).astype(np.float32)
                share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
                model.pair_weights[a, b] = fit(x[rows], y, "hinge", weight=share)
        return model

    def predict(self, text: str | None) -> tuple[str, float]:
        x = features(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        name, share = next(iter(self.families)), 1.0
        if self.family_weights:
            votes = {k: float(sigmoid(4 * (x @ w[:-1] + w[-1]))) for k, w in self.family_weights.items()}
            name = max(votes, key=votes.get)
            share = votes[name] / sum(votes.values())
        members = self.families[name]
        if len(members) == 1:
            return members[0], share
        wins = dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            w = self.pair_weights[a, b]
            p = float(sigmoid(4 * (x @ w[:-1] + w[-1])))
            wins[a] += p
            wins[b] += 1 - p
        best = max(wins, key=wins.get)
        return best, share * wins[best] / (len(members) - 1)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most about ``rows_per_language`` different texts of each language.

    Rows without letters or label are left out, and copies of a text count once."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, x.tobytes()) for text, lang in zip(*(c.to_pylist() for c in batch.columns))
                     if (x := features(text)) is not None]
            lang, x = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(x, pa.binary())], ["lang", "x"])

    sample = labelled_sample(rows, "lang", "text", rows_per_language).distinct().mapInArrow(run, "lang string, x binary")
    found = sorted((r[0], bytes(r[1])) for r in sample.collect())
    if not found:
        return LanguageModel()
    x = np.frombuffer(b"".join(v for _, v in found), np.float32).reshape(len(found), -1)
    return LanguageModel.train(x, np.array([lang for lang, _ in found]))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, over whole texts.

    ``lang_pred`` is a language the model has learned, or ``und`` with score 0 if the text is null or
    has no letters. The score, from 0 to 1, multiplies the family's share of the votes with the
    language's share within its family.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            lang, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
