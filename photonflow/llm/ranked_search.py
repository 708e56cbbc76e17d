"""Ranked search: the best documents for each query text, by exact inner products in sparse ball trees.

Documents are dealt into trees of bounded size. A node of a tree keeps the centroid of its documents and
the radius around it, as a whole and along each term, which bound every score below the node. Nodes are
visited best first and left out once their bound falls short of the scores already found. Scores are
exact integers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photonflow.session import materialize

TOP = 20
#: Documents in one tree, and in one leaf.
TREE_DOCS, LEAF_DOCS = 4096, 64
_REFINEMENTS = 4
#: Terms of query texts that one tree is asked for at a time.
BLOCK_TERMS = 50_000
#: ASCII letters and digits, and all that is not ASCII, make up terms. Only A-Z are lower-cased.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return text.translate(_FOLD).split() if text else []


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(term, docs, words)``: partial document counts by term; all words are counted under no term."""

    def flush():
        names = [None, *counts]
        columns = names, [docs, *counts.values()], [words] + [0] * len(counts)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))],
                                          ["term", "docs", "words"])

    counts, docs, words = Counter(), 0, 0
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            found = terms(text)
            counts.update(set(found))
            docs += bool(found)
            words += len(found)
        if len(counts) > 1_000_000:
            yield flush()
            counts, docs, words = Counter(), 0, 0
    yield flush()


def _split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [Counter(terms(t)) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        times = [len(f) for f in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).take(pa.array(np.repeat(np.arange(len(found)), times))) for c in ("item", "item_id")]
            + [pa.array([t for f in found for t in f], pa.binary()), pa.array([n for f in found for n in f.values()], pa.int64())],
            ["item", "item_id", "term", "times"])


class BallTree:
    """Sparse document vectors in nested balls.

    ``rows`` gives the terms of each document as positions in the weights, and ``values`` what one
    occurrence in a query text adds to the score, before weighting. Both sides are scaled by the root of a
    term's weight, which leaves inner products as they are.
    """

    def __init__(self, rows: list[np.ndarray], values: list[np.ndarray], weights: np.ndarray):
        self.weights = weights
        self.scale = np.sqrt(weights.astype(float))
        self.terms, self.values = np.concatenate(rows), np.concatenate(values)
        self.sizes = np.array([len(r) for r in rows])
        self.starts = np.cumsum(np.r_[0, self.sizes])
        self.scaled = self.values * self.scale[self.terms]
        self.norms = np.add.reduceat(self.scaled**2, self.starts[:-1])
        self.centres, self.spreads, self.radii, self.children, self.docs = [], [], [], [], []
        self._grow(np.arange(len(rows)))
        self.centres, self.spreads, self.radii = map(np.array, (self.centres, self.spreads, self.radii))

    def _cells(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors of ``docs`` lie in the term and value arrays, and where each begins there."""
        sizes = self.sizes[docs]
        begins = np.cumsum(np.r_[0, sizes[:-1]])
        return np.arange(sizes.sum()) + np.repeat(self.starts[docs] - begins, sizes), begins

    def _distances(self, docs: np.ndarray, cells: np.ndarray, begins: np.ndarray, point: np.ndarray) -> np.ndarray:
        products = np.add.reduceat(self.scaled[cells] * point[self.terms[cells]], begins)
        return np.maximum(self.norms[docs] - 2 * products + point @ point, 0)

    def _point(self, doc: int) -> np.ndarray:
        at = slice(self.starts[doc], self.starts[doc + 1])
        return np.bincount(self.terms[at], self.scaled[at], len(self.scale))

    def _grow(self, docs: np.ndarray) -> int:
        """Add the node of ``docs`` and all below it.

        Two documents far apart attract the first halves, and the centres of these the next ones.
        """
        cells, begins = self._cells(docs)
        centre = np.bincount(self.terms[cells], self.scaled[cells], len(self.scale)) / len(docs)
        away = self._distances(docs, cells, begins, centre)
        node = len(self.radii)
        self.centres.append(centre)
        most = np.zeros(len(self.scale))
        np.maximum.at(most, self.terms[cells], self.scaled[cells])
        self.spreads.append(np.maximum(most - centre, centre))
        # Squares are subtracted in the distance, so its error is relative to them.
        self.radii.append(np.sqrt(away.max() + 1e-9 * (self.norms[docs].max() + centre @ centre)))
        self.children.append(())
        self.docs.append(docs)
        if len(docs) > LEAF_DOCS:
            one = self._distances(docs, cells, begins, self._point(docs[away.argmax()]))
            two = self._distances(docs, cells, begins, self._point(docs[one.argmax()]))
            half = len(docs) // 2
            for _ in range(_REFINEMENTS):
                first = np.zeros(len(docs), bool)
                first[np.argsort(one - two, kind="stable")[:half]] = True
                mine = np.repeat(first, self.sizes[docs])
                left = np.bincount(self.terms[cells[mine]], self.scaled[cells[mine]], len(self.scale)) / half
                right = (centre * len(docs) - left * half) / (len(docs) - half)
                one, two = (self._distances(docs, cells, begins, p) for p in (left, right))
            order = np.argsort(one - two, kind="stable")
            self.children[node] = (self._grow(docs[order[:half]]), self._grow(docs[order[half:]]))
        return node

    def search(self, wanted: np.ndarray, times: np.ndarray, ids: np.ndarray, top: int) -> list[tuple[int, int]]:
        """The ``top`` best ``(score, -id)`` above 0 for a text that holds the terms ``wanted`` so often."""
        asked = times * self.scale[wanted]
        # No document lies farther from the centre, in the space of these terms, than the spreads allow.
        radii = np.minimum(self.radii, np.sqrt((self.spreads[:, wanted] ** 2).sum(axis=1)))
        bounds = self.centres[:, wanted] @ asked + np.sqrt(asked @ asked) * radii
        bounds = bounds * (1 + 1e-9) + 1
        factor = np.zeros(len(self.weights), np.int64)
        factor[wanted] = times * self.weights[wanted]
        best, queue = [], [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == top and -bound < best[0][0]:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            docs = self.docs[node]
            cells, begins = self._cells(docs)
            scores = np.add.reduceat(self.values[cells] * factor[self.terms[cells]], begins)
            least = best[0][0] if len(best) == top else 1
            for i in np.flatnonzero(scores >= least):
                entry = (int(scores[i]), -int(ids[docs[i]]))
                if len(best) < top:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)
        return best


def _vectors(texts: list[bytes | None], known: dict[bytes, int], all_docs: int, all_words: int):
    """``(which, rows, values)``: the documents that hold a known term, with the weight of each term in them."""
    which, rows, values = [], [], []
    for i, text in enumerate(texts):
        found = terms(text)
        counts = Counter(t for t in found if t in known)
        if counts:
            often = np.fromiter(counts.values(), np.int64, len(counts))
            length = 100 - 25 + (25 * len(found) * all_docs) // all_words
            which.append(i)
            rows.append(np.fromiter(map(known.__getitem__, counts), np.int64, len(counts)))
            values.append(1_000_000_000 * often // (1000 * often + 12 * length))
    return np.array(which, np.int64), rows, values


_FOUND = pa.schema([("item", pa.int64()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each query text, best first.

    A document scores the sum over the text's terms, repeats included, of a term's weight, which falls
    with the number of documents that hold it, times a share that grows with its occurrences in the
    document and falls with the document's length. Equal scores are ranked by id. Documents that score
    0 are left out, so a text without known terms gives no rows.

    Documents without an id and texts without terms are left out. Repeated rows of ``items`` count once;
    different texts with one ``item_id`` are ranked apart.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    given = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    asked = materialize(given.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text").mapInArrow(
        _split_items, "item long, item_id long, term binary, times long"), "query-terms")

    counted = docs.select("text").mapInArrow(_count, "term binary, docs long, words long")
    needed = asked.select("term").distinct().union(asked.sparkSession.createDataFrame([(None,)], "term binary"))
    needed = needed.withColumnRenamed("term", "needed")
    counts = counted.join(needed, F.col("term").eqNullSafe(F.col("needed")), "left_semi")
    counts = materialize(counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")), "term-counts")
    all_docs, all_words = counts.where("term is null").select("docs", "words").first() or (0, 0)

    weight = F.floor(1000 * F.log((2.0 * all_docs + 2) / (2 * F.col("docs") + 1))).cast("long")
    weighed = asked.join(counts.select("term", weight.alias("weight")), "term").where("weight > 0")
    blocks = 1 + asked.count() // BLOCK_TERMS
    trees = 1 + all_docs // TREE_DOCS
    texts = weighed.groupBy("item", "item_id").agg(F.collect_list(F.struct("term", "times", "weight")).alias("terms"))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    texts = texts.withColumn("block", F.pmod("item", F.lit(blocks)).cast("int")).withColumn("tree", numbers(trees))
    dealt = docs.where("doc_id is not null and text is not null").withColumn(
        "tree", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(trees)).cast("int")).withColumn("block", numbers(blocks))

    def answer(documents: pa.Table, queries: pa.Table) -> pa.Table:
        lists = queries.column("terms").to_pylist()
        known = {t["term"]: t["weight"] for q in lists for t in q}
        weights, number = np.array([*known.values()], np.int64), {t: i for i, t in enumerate(known)}
        which, rows, values = _vectors(documents.column("text").cast(pa.binary()).to_pylist(), number, all_docs, all_words)
        out = []
        if len(which):
            ids = documents.column("doc_id").to_numpy()[which]
            tree = BallTree(rows, values, weights)
            for item, item_id, q in zip(queries.column("item").to_pylist(), queries.column("item_id").to_pylist(), lists):
                wanted = np.array([number[t["term"]] for t in q])
                found = tree.search(wanted, np.array([t["times"] for t in q]), ids, top)
                out += [(item, item_id, -doc, score) for score, doc in found]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or [[]] * 4, schema=_FOUND)

    found = dealt.groupBy("tree", "block").cogroup(texts.groupBy("tree", "block")).applyInArrow(
        answer, "item long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
