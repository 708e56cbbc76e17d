"""Benchmark contamination: short test items found inside documents of any length."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Characters of test items that one pass over the documents holds in each task.
BLOCK_CHARS = 8_000_000
_WORD = re.compile(r"[^\W_]+")


def runs(text: str | None, size: int) -> set[str]:
    """Distinct runs of ``size`` lower-cased words (letters and digits)."""
    words = _WORD.findall(text.lower()) if text else []
    return set(map(" ".join, zip(*(words[i:] for i in range(size)))))


class ItemIndex:
    """MinHash sketches of test items, kept apart by the items' size.

    An item with n shingles is contained in a document if at least ``need = ceil(t * n)`` of them
    occur there. A document can then lack at most ``n - need``, so of the ``n - need + 1`` shingles
    with the smallest hashes at least one occurs in it: the sketch misses nothing. Items are grouped
    by powers of two of ``need``, and a document is held only against the groups it is large enough
    to contain. Every hit is verified by counting the item's shingles in the document. An item of fewer
    words than a shingle is contained where its words stand in a row.
    """

    def __init__(self, items: list[tuple], size: int, threshold: float):
        self.size = size
        self.parts: dict[int, dict[str, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.items = []
        self.short: dict[int, dict[str, list]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = _WORD.findall(text.lower()) if text else []
            if 0 < len(words) < size:
                self.short[len(words)][" ".join(words)].append(item_id)
                continue
            if own := runs(text, size):
                need = max(1, math.ceil(threshold * len(own) - 1e-9))
                part = self.parts[need.bit_length()]
                ranked = sorted(own, key=lambda s: (xxhash.xxh64_intdigest(s), s))
                for s in ranked[: len(own) - need + 1]:
                    part[s].append(len(self.items))
                self.items.append((item_id, own, need))

    def matches(self, text: str | None) -> list[tuple]:
        """``(item_id, shared, shingles)`` for each item that the text contains."""
        own = runs(text, self.size)
        seen = set()
        for bits, part in self.parts.items():
            if len(own) >= 1 << (bits - 1):
                for s in part.keys() & own:
                    seen.update(part[s])
        found = [(self.items[i][0], len(self.items[i][1] & own), len(self.items[i][1]), self.items[i][2]) for i in sorted(seen)]
        brief = [(item, 1, 1) for n, known in self.short.items() for s in known.keys() & runs(text, n) for item in known[s]]
        return brief + [(item, shared, total) for item, shared, total, need in found if shared >= need]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    """The test items in blocks of about ``block_chars`` characters, however many there are."""
    items = benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    items = items.where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(total / block_chars)
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                 min_containment: float = MIN_CONTAINMENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, item_id, shared, shingles, containment)`` for each test item found in a document.

    An item counts as found if the document holds at least ``min_containment`` of its distinct word
    shingles, or all words in a row of an item shorter than a shingle. Texts are read whole, without shuffling them. Null or wordless texts and items match
    nothing; equal items with different ids are all reported.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, shared long, shingles long"
    out = docs.sparkSession.createDataFrame([], schema)

    for items in _blocks(benchmark, item_col, item_text_col, block_chars):
        def run(batches, items=items):
            index = ItemIndex(items, shingle_words, min_containment)
            for batch in batches:
                found = [(d.as_py(), *m) for d, t in zip(batch.column(0), batch.column(1)) for m in index.matches(t.as_py())]
                columns = list(zip(*found)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "shared", "shingles"])

        out = out.union(rows.mapInArrow(run, schema))
    return out.withColumn("containment", F.col("shared") / F.col("shingles"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                      min_containment: float = MIN_CONTAINMENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that contain no test item, with all their columns and without a shuffle."""
    for items in _blocks(benchmark, item_col, item_text_col, block_chars):
        def run(batches, items=items):
            index = ItemIndex(items, shingle_words, min_containment)
            for batch in batches:
                texts = batch.column(batch.schema.names.index(text_col))
                yield batch.filter(pa.array([not index.matches(t.as_py()) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
