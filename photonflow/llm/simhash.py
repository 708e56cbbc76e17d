"""Near-duplicate documents by 64-bit SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photonflow.llm.graph import components
from photonflow.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
TILE_ROWS = 2048
_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, as a signed 64-bit number.

    Words lie between ASCII white space, with A-Z lower-cased. A text shorter than one shingle
    counts as one; a text without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, simhash)`` for every row of ``docs``, over whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "simhash"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, simhash long")


def _tile_links(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the index of the first one connected to it by steps of ``max_bits``.

    Rows are ordered by population count, so that a block of rows is compared only with the stretch
    whose counts lie within ``max_bits``.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    p, ones = prints[order], ones[order]
    near = np.zeros((len(p), len(p)), dtype=bool)
    for start in range(0, len(p), 256):
        end = min(start + 256, len(p))
        stop = np.searchsorted(ones, ones[end - 1] + max_bits, side="right")
        hit = np.bitwise_count(p[start:end, None] ^ p[None, start:stop]) <= max_bits
        near[start:end, start:stop] = hit
        near[start:stop, start:end] |= hit.T
    root = np.full(len(p), -1)
    for i in range(len(p)):
        if root[i] < 0:
            edge = np.array([i])
            root[i] = i
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & (root < 0))
                root[edge] = i
    out = np.empty(len(p), dtype=np.int64)
    out[order] = order[root]
    return out


def _near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``(simhash, node)`` within ``max_bits``.

    Fingerprints are cut into ``max_bits + 2`` blocks. Two that differ in at most ``max_bits`` bits
    agree on two whole blocks at least, so only rows with an equal pair of blocks need comparing. A
    key with more than ``TILE_ROWS`` rows is cut into tiles, and each pair of tiles is a task's work
    of its own.
    """
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    signed = [(m - (1 << 64)) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keyed = prints.select(
        "simhash", "node",
        F.posexplode(F.array(*(F.col("simhash").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("band", "key"),
    )
    sizes = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    tiled = (
        keyed.join(sizes, ["band", "key"])
        .withColumn("tile", F.pmod(F.xxhash64("simhash"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("band", "key", F.least("tile", "other").alias("t1"), F.greatest("tile", "other").alias("t2"),
                "simhash", "node")
    )
    group = ["band", "key", "t1", "t2"]

    def links_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        p = batch.column("simhash").to_numpy().view(np.uint64)
        node = batch.column("node").to_numpy()
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in group])
        cut = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        left, right = [], []
        for lo, hi in zip(np.r_[0, cut], np.r_[cut, len(p)]):
            root = _tile_links(p[lo:hi], max_bits)
            moved = root != np.arange(hi - lo)
            left.append(node[lo:hi][moved])
            right.append(node[lo:hi][root[moved]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in group])
            last = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole:
                yield links_of(batch.slice(0, whole))
            rest = batch.slice(whole)
        if rest is not None:
            yield links_of(rest)

    return tiled.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` that links reach. Null and empty texts share fingerprint zero and are
    linked like any others. Repeated rows are returned as often as they occur. A row with a null id
    joins its group but never names it, so a group of such rows alone has a null ``component_id``.
    """
    found = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = found.groupBy("simhash").agg(F.min("doc_id").alias("node"))
    linked = components(_near_links(distinct.where("node is not null"), max_bits))
    named = distinct.join(linked, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each near-duplicate group, with all their columns.

    Of rows with the same id one stays. Rows with a null id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept")).distinct()
    named = docs.join(kept, docs[id_col] == kept["__kept"], "left_semi").dropDuplicates([id_col])
    return named.union(docs.where(F.col(id_col).isNull()))
