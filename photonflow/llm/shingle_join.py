"""Near-duplicate documents by the Jaccard similarity of their word shingles, joined exactly.

Documents that might be similar are first brought together in clusters. There they are put into groups
of similar ones, and each group keeps the union of its members' shingles. A document's overlap with the
union bounds its overlap with every member, so only groups that could hold a partner are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photonflow.llm.graph import components
from photonflow.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Documents in a group with one union of shingles.
GROUP_DOCS = 32
#: Shingles of a cluster that one tile holds. Larger clusters are compared tile by tile.
TILE_SHINGLES = 1_000_000
#: Documents with more shingles than this offer three in ten of them as common ground.
_SMALL = 256
#: A shingle found in more documents counts as equally common.
_COMMON = 100_000


def shingle_hashes(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct word shingles, sorted.

    Words lie between ASCII white space, with A-Z lower-cased. A text shorter than one shingle counts
    as one; a text without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, "<u8")
    if len(words) <= size:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.unique(np.array(list(map(xxhash.xxh64_intdigest, runs)), "<u8"))


def _set_id(hashes: np.ndarray) -> int | None:
    """A number for the whole set, equal for copies; none for an empty set."""
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).view(np.int64)) if len(hashes) else None


def _hashed(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    return [shingle_hashes(t, size) for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _common_ground(hashes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Shingles by which similar documents find each other, and how many of the commonest to pass over.

    At most ``allowed`` shingles of a document are missing from a similar one. So of any selection made
    by hash alone, the ``allowed + 1`` rarest include the rarest that both hold. Small documents
    select all their shingles and large ones three in ten; those in between do both. The lowest bit
    tells the two selections apart.
    """
    allowed = len(hashes) * (100 - percent) // 100
    even = hashes & ~np.uint64(1)
    if len(hashes) <= _SMALL:
        yield even, len(even) - allowed - 1
    if 100 * len(hashes) >= percent * _SMALL:
        some = even[hashes < np.uint64(3 * 2**64 // 10)] | np.uint64(1)
        yield some, len(some) - allowed - 1


def _emit_shingles(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        columns = [], [], []
        for hashes in _hashed(batch, size):
            node = _set_id(hashes)
            if node is None or node in seen:
                continue
            if len(seen) > 1_000_000:
                seen.clear()
            seen.add(node)
            for chosen, skip in _common_ground(hashes, percent):
                for column, values in zip(columns, (chosen.view(np.int64), np.full(len(chosen), node), np.full(len(chosen), skip, np.int32))):
                    column.append(values)
        if columns[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["shingle", "node", "skip"])


def _shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose shingle occurs in several documents, with their number. Expects rows sorted by shingle.

    At most ``_COMMON`` rows are held back to count a shingle; from there on its rows pass at once.
    """

    def counted(rows: list[np.ndarray]) -> pa.RecordBatch:
        shingle, node, skip = rows
        new = np.r_[True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])]
        shingle, node, skip = shingle[new], node[new], skip[new]
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        sizes = np.diff(np.r_[starts, len(shingle)])
        docs = np.repeat(np.where(shingle[starts] == over, _COMMON, np.minimum(sizes, _COMMON)), sizes)
        take = docs > 1
        return pa.RecordBatch.from_arrays(
            [pa.array(c[take]) for c in (shingle, node, skip, docs.astype(np.int32))], ["shingle", "node", "skip", "docs"])

    held, over = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy() for c in batch.columns]
        if held is not None:
            rows = [np.concatenate(c) for c in zip(held, rows)]
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if cut:
            yield counted([c[:cut] for c in rows])
        held = [c[cut:] for c in rows]
        if len(held[0]) > _COMMON or held[0][0] == over:
            over = held[0][0]
            yield counted(held)
            held = None
    if held is not None:
        yield counted(held)


def _clusters(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, component)``: sets that might be similar share a component; sets without such are absent."""
    offered = docs.select("text").mapInArrow(lambda b: _emit_shingles(b, size, percent), "shingle long, node long, skip int")
    shared = offered.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(
        _shared_shingles, "shingle long, node long, skip int, docs int")
    by_doc = Window.partitionBy("node", F.col("shingle").bitwiseAND(F.lit(1))).orderBy(F.desc("docs"), "shingle")
    rare = shared.withColumn("place", F.row_number().over(by_doc)).where("place > skip").select("shingle", "node")
    rare = materialize(rare, "rare-shingles")
    hub = rare.groupBy("shingle").agg(F.min("node").alias("hub"))
    return components(rare.join(hub, "shingle").where("node != hub").select("node", "hub").distinct())


def similar_sets(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> np.ndarray:
    """For each non-empty set of hashes, the index of one set to which links of similarity lead.

    Neighbours in the order of the least hash are likely to be similar and form the groups. Sets already
    connected are not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.cumsum(np.r_[0, sizes])
    flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    label = np.arange(len(order))
    held = np.zeros(len(flat), bool)
    for low in range(0, len(order), GROUP_DOCS):
        high = min(low + GROUP_DOCS, len(order))
        if (label[low:] == label[low]).all():
            continue
        union = flat[starts[low]: starts[high]]
        held[union] = True
        overlap = np.add.reduceat(held[flat[starts[low]:]], starts[low:-1] - starts[low], dtype=np.int64)
        held[union] = False
        opens = np.r_[np.zeros(low, bool), 100 * overlap >= percent * sizes[low:]]
        for i in range(low, high):
            fits = (percent * sizes <= 100 * sizes[i]) & (100 * sizes >= percent * sizes[i])
            asks = np.flatnonzero(opens & fits & (label != label[i]))
            if not len(asks):
                continue
            own = flat[starts[i]: starts[i + 1]]
            held[own] = True
            ends = np.cumsum(sizes[asks])
            at = np.arange(ends[-1]) + np.repeat(starts[asks] - np.r_[0, ends[:-1]], sizes[asks])
            shared = np.add.reduceat(held[flat[at]], np.r_[0, ends[:-1]], dtype=np.int64)
            held[own] = False
            linked = label[asks[100 * shared >= percent * (sizes[asks] + sizes[i] - shared)]]
            if len(linked):
                label[np.isin(label, linked)] = label[i]
    root = np.empty(len(order), np.int64)
    root[order] = np.array(order)[label]
    return root


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between documents that connect all similar ones of each cluster."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _hashed(batch, size)
            # Another text under the same id is not the one that is meant.
            same = pa.array([_set_id(s) == n for s, n in zip(sets, batch.column("node").to_pylist())], pa.bool_())
            found = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            columns = [*(batch.column(c) for c in ("component", "tiles", "tile", "doc")), found]
            yield pa.RecordBatch.from_arrays(columns, ["component", "tiles", "tile", "doc", "hashes"]).filter(same)

    def link(rows: pa.Table) -> pa.Table:
        doc = rows.column("doc").to_numpy()
        root = similar_sets([s.values.to_numpy().view(np.uint64) for s in rows.column("hashes")], percent)
        return pa.table({"a": doc, "b": doc[root]})

    # Members may be any share of the documents, so the join takes the same way at every size.
    texts = docs.join(members.hint("merge"), docs["doc_id"] == members["doc"]).select("component", "tiles", "tile", "doc", "node", "text")
    sets = texts.mapInArrow(hashed, "component long, tiles int, tile int, doc long, hashes array<long>")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "component", F.least("tile", "other").alias("t1"), F.greatest("tile", "other").alias("t2"), "doc", "hashes")
    return pairs.groupBy("component", "t1", "t2").applyInArrow(link, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                      min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked if the intersection of their sets of word shingles has at least
    ``min_percent`` of the size of the union. ``component_id`` is the smallest id that links reach. Null
    and wordless texts have no shingles and are linked with nothing. Repeated rows are returned as often
    as they occur. A row with a null id takes the component of a copy that has an id, else null.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _hashed(batch, shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_set_id, sets), pa.int64())],
                ["doc_id", "n_shingles", "node"])

    found = materialize(docs.mapInArrow(measure, "doc_id long, n_shingles long, node long"), "shingle-sets")
    first = found.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc"), F.min("n_shingles").alias("n"))
    clusters = _clusters(docs, shingle_words, min_percent).join(first, "node")
    sizes = clusters.groupBy("component").agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("tiles"))
    members = clusters.join(sizes, "component").withColumn("tile", F.pmod(F.hash("node"), "tiles"))
    members = materialize(members.select("component", "tiles", "tile", "doc", "node"), "clusters")
    linked = components(_links(docs, members, shingle_words, min_percent)).withColumnRenamed("component", "least")
    named = first.join(linked, first["doc"] == linked["node"], "left").select(
        first["node"], F.coalesce("least", "doc").alias("component_id"))
    return found.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", F.when(F.col("node").isNull(), F.col("doc_id"))).alias("component_id"))
