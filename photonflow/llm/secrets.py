"""Credentials in text: candidate strings, and a random forest that removes the false positives."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
#: Documents whose words give the planted findings their surroundings.
CONTEXT_DOCS = 400
#: The dictionary holds the words found in at least this share of all documents, which bounds its size.
WORD_SHARE = 1e-4
TRAINING_FINDINGS = 6_000
MASK = "<secret>"
#: Strings of at least 16 characters that may be a credential, and private key blocks.
CANDIDATE = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----.*?-----END [A-Z ]*PRIVATE KEY-----|[A-Za-z0-9+/_.\-]{16,}={0,2}", re.S
)
#: Openings of widespread credential formats.
PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-", "-----BEGIN")
SECRET_WORDS = re.compile(r"token|secret|passw|pwd|credential|private|auth|api[_-]?key|access[_-]?key|bearer", re.I)
HARMLESS_WORDS = re.compile(r"commit|sha\d*|md5|checksum|digest|hash|uuid|guid|etag|revision|build|version|order|tracking", re.I)
TEST_PATH = re.compile(r"test|example|sample|fixture|mock|\.lock|docs?/", re.I)
_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Long strings with a digit may be credentials, whose letters are no words.
_NO_WORDS = r"(?<![A-Za-z0-9+/_.\-])(?=[A-Za-z+/_.\-]*[0-9])[A-Za-z0-9+/_.\-]{16,}"


def candidates(text: str | None) -> list[tuple[int, str, str, str]]:
    """``(start, value, words before, words after)`` for each string that holds letters and digits."""
    found = []
    for m in CANDIDATE.finditer(text or ""):
        value = m[0] if m[0].startswith("-----") else m[0].rstrip(".-")
        if len(value) >= 16 and any(c.isdigit() for c in value) and any(c.isalpha() for c in value):
            start, end = m.start(), m.start() + len(value)
            found.append((start, value, text[max(0, start - 40): start], text[end: end + 30]))
    return found


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(value: str, before: str, after: str, path: str | None, dictionary: frozenset[str]) -> list[float]:
    """The forest's features: length, characters and their transitions, words within, path and neighbours."""
    kinds = [_kind(c) for c in value]
    n = len(value)
    words = [w for w in _RUN.findall(value) if len(w) >= 3 and w.lower() in dictionary]
    near = " ".join(before.split()[-3:])
    return [
        float(min(n, 200)),
        kinds.count(0) / n, kinds.count(2) / n, kinds.count(3) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        -sum(k / n * math.log2(k / n) for k in Counter(value).values()),
        sum(map(len, words)) / n,
        float(value.startswith(PREFIXES)),
        float(before.rstrip(" \"'`").endswith(("=", ":"))),
        float(bool(SECRET_WORDS.search(near))),
        float(bool(HARMLESS_WORDS.search(near) or HARMLESS_WORDS.search(after[:12]))),
        float(bool(path and TEST_PATH.search(path))),
    ]


def labelled_findings(texts: list[str], n: int = TRAINING_FINDINGS, seed: int = 5) -> list[tuple[str, str, str, str, float]]:
    """``(value, before, after, path, label)``: made-up credentials and look-alikes set among real words."""
    rng = random.Random(seed)
    words = [t.split() for t in texts if t and len(t.split()) > 8] or [["a", "text"] * 5]
    plain = sorted({w.strip(string.punctuation).lower() for t in words for w in t if len(w) > 3}) or ["word"]
    some = lambda alphabet, size: "".join(rng.choices(alphabet, k=size))
    hexa, both, caps = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    named = ("token", "secret", "password", "api_key", "access_key", "auth_token", "client_secret", "credential")
    harmless = ("commit", "sha256", "md5", "checksum", "digest", "uuid", "etag", "revision", "build", "version")
    out = []
    for i in range(n):
        t = rng.choice(words)
        at = rng.randrange(len(t) - 4)
        before, after, path = " ".join(t[at: at + 2]), " ".join(t[at + 2: at + 4]), rng.choice(["src", "web", "test/data", "conf"])
        if i % 2:
            shape = rng.randrange(4)
            if shape == 0:
                opening = rng.choice(PREFIXES[:-1])
                value = opening + (some(caps, 16) if opening in ("AKIA", "ASIA") else some(both, rng.randint(16, 40)))
                before += rng.choice((" ", " ", " = \"", ": "))
            else:
                size = rng.choice((16, 18, 20, 24, 32, 40, 40, 48, 64))
                value = some((hexa, hexa.upper(), both)[shape - 1], size)
                name = rng.choice(named)
                before += f" {rng.choice((name, name.upper()))}{rng.choice((' = ', '=', ': '))}{rng.choice(('', chr(34), chr(39)))}"
        else:
            shape = rng.randrange(5)
            if shape == 0:
                value, before = some(hexa, rng.choice((32, 40, 64))), f"{before} {rng.choice(harmless)}{rng.choice((' ', ': ', '='))}"
            elif shape == 1:
                value = "-".join(some(hexa, k) for k in (8, 4, 4, 4, 12))
                before += rng.choice((" ", " id=", " uuid: "))
            elif shape == 2:
                value = rng.choice("-_./").join([*rng.choices(plain, k=rng.randint(3, 5)), str(rng.randint(1, 2030))])
                before += rng.choice((" ", " = "))
            elif shape == 3:
                value = rng.choice(("your-api-key-here-1", "example-token-123456", "xxxxxxxxxxxxxxxx1234", "changeme-password-1"))
                before += f" {rng.choice(named)} = \""
            else:
                value = "".join(w.title() for w in rng.choices(plain, k=4)) + str(rng.randint(0, 99))
                before += " "
            value = value if len(value) >= 16 else value + "-0000000000000000"[: 16 - len(value)]
        out.append((value, before, after, path, float(i % 2)))
    return out


class SecretModel:
    """A forest trained on labelled findings, with the dictionary its features need."""

    def __init__(self, forest: RandomForestClassificationModel, dictionary: frozenset[str]):
        self.forest, self.dictionary = forest, dictionary


def _common_words(texts: DataFrame) -> list[str]:
    """Lower-cased words of three letters or more in at least ``WORD_SHARE`` of all texts."""
    runs = F.regexp_extract_all(F.regexp_replace("text", _NO_WORDS, " "), F.lit(_RUN.pattern), F.lit(0))
    words = F.array_distinct(F.transform(F.filter(runs, lambda w: F.length(w) >= 3), F.lower))
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r[0] for r in counts.where(F.col("count") >= WORD_SHARE * texts.count()).select("word").collect()]


def _drawn(texts: DataFrame, n: int) -> list[str]:
    """``n`` different texts drawn by hash, the same ones in whatever order the rows come."""
    hashed = texts.withColumn("hash", F.xxhash64("text", F.lit(5)))
    last = hashed.select("hash").distinct().orderBy("hash").limit(n).agg(F.max("hash")).first()[0]
    return [r["text"] for r in hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).orderBy("hash").collect()]


def train_secret_model(docs: DataFrame, text_col: str = "text", findings: DataFrame | None = None,
                       n_findings: int = TRAINING_FINDINGS) -> SecretModel:
    """Train on ``findings`` (value, before, after, path, label 0 or 1), or on ``n_findings`` planted ones.

    Planted findings stand among words of up to ``CONTEXT_DOCS`` documents; the dictionary is made of
    the words of all documents.
    """
    spark = docs.sparkSession
    spoken = docs.where(F.length(text_col) > 0).select(F.col(text_col).alias("text"))
    dictionary = frozenset([*_common_words(spoken), "your", "example", "key", "here", "changeme", "password", "token", "secret"])
    rows = [tuple(r) for r in findings.select("value", "before", "after", "path", "label").collect()] if findings is not None \
        else labelled_findings(_drawn(spoken, CONTEXT_DOCS), n_findings)
    known = [(describe(v, b, a, p, dictionary), y) for v, b, a, p, y in rows]
    train = spark.createDataFrame(known, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")
    return SecretModel(RandomForestClassifier(numTrees=30, maxDepth=7, seed=3).fit(train), dictionary)


def find_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", min_score: float = MIN_SCORE) -> DataFrame:
    """``(doc_id, start, length, value_sha256, text_hash, score, is_secret)`` for each candidate string.

    ``start`` and ``length`` count characters from 0. Values themselves are never returned. Null texts
    have no candidates; repeated rows repeat their findings.
    """
    dictionary = model.dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, path, key in zip(*(c.to_pylist() for c in batch.columns)):
                for start, value, before, after in candidates(text):
                    out.append((doc, start, len(value), hashlib.sha256(value.encode()).hexdigest(), key,
                                describe(value, before, after, path, dictionary)))
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "start", "length", "value_sha256", "text_hash", "x"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(path_col).cast("string").alias("path"), F.xxhash64(text_col).alias("text_hash"))
    found = rows.mapInArrow(run, "doc_id long, start long, length long, value_sha256 string, text_hash long, x array<double>")
    scored = model.forest.transform(found.withColumn("features", array_to_vector("x")))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(
        "doc_id", "start", "length", "value_sha256", "text_hash", "score", (F.col("score") >= min_score).alias("is_secret")
    )


def mask_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``docs`` with every credential in the text replaced by ``<secret>``; all rows and columns stay.
    A column ``n_chars`` is brought up to date.

    Findings are joined back by the text's hash, so repeated or null ids do no harm.
    """
    rows = docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"), F.col(path_col).alias("path"))
    found = find_secrets(rows, model, path_col="path").where("is_secret")
    spans = found.groupBy(F.col("text_hash").alias("__hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias("__spans")
    )
    text = F.col(text_col)
    masked = F.aggregate(
        "__spans", text,
        lambda t, s: F.concat(F.substring(t, F.lit(1), s["start"].cast("int")), F.lit(MASK),
                              F.substring(t, (s["start"] + s["length"] + 1).cast("int"), F.length(t))),
    )
    joined = docs.join(spans, F.xxhash64(text) == F.col("__hash"), "left")
    joined = joined.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(masked))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length(text)))
    return joined.select(docs.columns)
