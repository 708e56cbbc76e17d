"""Removal of byte strings that repeat across a corpus, by blockwise suffix sorting."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 100
#: Bytes of text that a task works on at a time.
CHUNK_BYTES = 4_000_000
_BLOCK = 16
_HEAD = 32
#: Any two residues mod 31 have a common shift that takes both into this set.
COVER_PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
_FIRST = np.iinfo(np.int64).min


def _words_at(text: np.ndarray, offset: int, n: int) -> np.ndarray:
    """The big-endian 8-byte word at each of the first ``n`` places after ``offset``."""
    return np.ndarray((n,), ">u8", text, offset, (1,))


def segments(text: np.ndarray, bounds: np.ndarray, length: int = LENGTH):
    """Runs of neighbouring strings of ``length`` bytes whose least block hash is the same.

    ``text`` holds documents end to end, cut at ``bounds``. Equal strings have the same least hash,
    whatever surrounds them, so strings only need comparing within a key. Returns the first start, the
    last start and the key of each run, and whether its least block occurs again inside it, without
    which no string can occur twice in one run.
    """
    reach = length - _BLOCK + 1
    n = len(text)
    padded = np.concatenate([text, np.zeros(length + 16, np.uint8)])
    h = _words_at(padded, 0, n + length).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h ^= _words_at(padded, 8, n + length).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x165667B19E3779F9)
    h ^= h >> np.uint64(32)
    least, span = h, 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: n + 1], least[reach - span: reach - span + n + 1])
    edge = np.zeros(n + 2, np.int64)
    whole = np.diff(bounds) >= length
    edge[bounds[:-1][whole]] += 1
    edge[bounds[1:][whole] - length + 1] -= 1
    valid = np.cumsum(edge)[: n + 1] > 0
    same = (least[1:] == least[:-1]) & valid[1:] & valid[:-1]
    first = np.flatnonzero(valid & np.r_[True, ~same])
    last = np.flatnonzero(valid & np.r_[~same, True])
    again = np.cumsum(np.r_[0, (h[:n] == least[:n]) & same])
    return first, last, least[first].view(np.int64), again[last] > again[first]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with about ``CHUNK_BYTES`` of text, joined end to end."""
    texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
    sizes = np.cumsum([0, *map(len, texts)])
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(sizes, sizes[lo] + CHUNK_BYTES, side="right")) - 1)
        yield batch.slice(lo, hi - lo), np.frombuffer(b"".join(texts[lo:hi]), np.uint8), sizes[lo: hi + 1] - sizes[lo]
        lo = hi


def _complete_keys(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that hold every row of their keys."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size < least_bytes:
            continue
        rows = pa.Table.from_batches(held)
        keys = rows.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield rows.slice(0, cut)
            held, size = rows.slice(cut).to_batches(), 0
    if held:
        yield pa.Table.from_batches(held)


def _emit_keys(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, text, bounds in _chunks(batch):
            first, _, key, again = segments(text, bounds, length)
            row = rows.column(0).to_numpy()[np.searchsorted(bounds, first, side="right") - 1]
            times = 1 + again
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(key, times)), pa.array(np.repeat(row, times))],
                                             ["key", "row"])


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _complete_keys(batches, CHUNK_BYTES):
        key = rows.column("key").to_numpy()
        next_same = key[1:] == key[:-1]
        shared = np.r_[False, next_same] | np.r_[next_same, False]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.column("row").to_numpy()[shared]), pa.array(key[shared])], ["row", "key"]
        )


def _numbered(doc: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Numbers in the order of the pairs of ``doc`` and ``part``, equal for equal pairs."""
    order = np.lexsort((part, doc))
    doc, part = doc[order], part[order]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(np.r_[False, (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])][: len(order)])
    return out


def _emit_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each run whose key occurs elsewhere; copies within a chunk are settled at once."""
    for batch in batches:
        for rows, text, bounds in _chunks(batch):
            first, last, key, _ = segments(text, bounds, length)
            at = np.searchsorted(bounds, first, side="right") - 1
            wanted = rows.column(3)
            owner = np.repeat(np.arange(len(rows)), [len(k) if k.is_valid else 0 for k in wanted])
            shared = wanted.flatten().to_numpy()
            mark = np.int64(0x2545F4914F6CDD1D)
            take = np.isin(key ^ at * mark, shared ^ owner * mark)
            first, last, key, at = first[take], last[take], key[take], at[take]
            doc, part = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            number = _numbered(doc, part)[at]
            order = np.lexsort((first, number))
            start = (first - bounds[at])[order]
            data, seen, pieces = text.tobytes(), {}, []
            for a, b, *place in zip(first[order].tolist(), (last[order] + length).tolist(), number[order].tolist(), start.tolist()):
                piece = data[a:b]
                # A repeated row has the same piece at the same place, which is no copy.
                pieces.append(piece if seen.setdefault(piece, place) == place else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[order]), pa.array(doc[at][order]), pa.array(part[at][order]), pa.array(start),
                 pa.array(start + (last - first)[order] + length), pa.array(pieces, pa.binary())],
                ["key", "doc", "part", "start", "stop", "piece"],
            )


def _cover_shifts() -> np.ndarray:
    """For each pair of residues, the least shift that takes both into the cover."""
    inside = np.isin(np.arange(2 * COVER_PERIOD), [*COVER, *(c + COVER_PERIOD for c in COVER)])
    r = np.arange(COVER_PERIOD)
    shifts = np.arange(COVER_PERIOD)
    both = inside[(r[:, None] + shifts)][:, None] & inside[(r[:, None] + shifts)][None]
    return both.argmax(axis=2)


_SHIFTS = _cover_shifts()


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A class number for each start, equal where the next ``length`` bytes are equal.

    Strings are sorted by their first and last 32 bytes. What lies between is settled by ranks that
    were computed beforehand for the places of a difference cover: any two places have a shift of at
    most 30 bytes that takes both to ranked places, and the ranked stretch from there reaches the last
    32 bytes. Ties are split around a pivot by these ranks until every group is a class, so that no
    comparison reads more than a few numbers, however long the repeat.
    """
    padded = np.concatenate([text, np.zeros(length + _HEAD, np.uint8)])
    middle = length - _HEAD
    places = np.flatnonzero(np.isin(np.arange(len(text)) % COVER_PERIOD, COVER))
    rank = np.zeros(len(text) + COVER_PERIOD, np.int64)
    rank[places] = _dense(_strings_at(padded, middle, len(text))[places])
    edges = _strings_at(padded, _HEAD, len(text) + middle)
    group = _dense(np.stack([edges[starts], edges[starts + middle]], axis=1).view(f"S{2 * _HEAD}").ravel())
    out = np.full(len(starts), -1)
    left, found = np.arange(len(starts)), 0
    while len(left):
        order = np.argsort(group, kind="stable")
        left, group = left[order], group[order]
        cut = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1]
        sizes = np.diff(np.r_[cut, len(group)])
        pivot = starts[np.repeat(left[cut + sizes // 2], sizes)]
        own = starts[left]
        shift = _SHIFTS[own % COVER_PERIOD, pivot % COVER_PERIOD]
        side = np.sign(rank[own + shift] - rank[pivot + shift])
        number = np.repeat(np.arange(len(cut)), sizes)
        same = side == 0
        out[left[same]] = found + number[same]
        found += len(cut)
        left, group = left[~same], (2 * number + (side > 0))[~same]
    return out


def _strings_at(text: np.ndarray, size: int, n: int) -> np.ndarray:
    """The string of ``size`` bytes at each of the first ``n`` places, as a view of the text."""
    return np.ndarray((n,), f"S{size}", text, 0, (1,))


def _dense(strings: np.ndarray) -> np.ndarray:
    """Ranks in the order of the strings' bytes, equal for equal strings."""
    order = np.argsort(strings)
    ordered = strings[order]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]][: len(order)])
    return out


def _settle(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The stretches of one suffix bucket that repeat an earlier string."""
    doc, part, start, stop = (rows.column(c).to_numpy() for c in ("doc", "part", "start", "stop"))
    number = _numbered(doc, part)
    pieces = rows.column("piece").to_pylist()
    order = np.lexsort((start, number))
    seen, kept, gone = {}, [], []
    for i in order.tolist():
        piece = pieces[i]
        if piece is None:
            gone.append(i)
        elif (j := seen.setdefault(piece, i)) == i:
            kept.append(i)
        elif (number[j], start[j]) != (number[i], start[i]):
            gone.append(i)
    gone = np.array(gone, np.int64)
    found, starts, stops = [gone], [start[gone]], [stop[gone]]
    if kept:
        kept = np.array(kept)
        text = np.frombuffer(b"".join(pieces[i] for i in kept), np.uint8)
        sizes = stop[kept] - start[kept]
        bases = np.cumsum(np.r_[0, sizes[:-1]])
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(kept)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(np.r_[0, counts[:-1]]), counts)
        same = equal_strings(text, bases[owner] + offset, length)
        d, p = number[kept][owner], start[kept][owner] + offset
        by = np.lexsort((p, d, same))
        new = np.r_[True, same[by][1:] != same[by][:-1]]
        earliest = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
        later = np.zeros(len(by), bool)
        later[by] = (d[by] != d[earliest]) | (p[by] != p[earliest])
        run = later & np.r_[True, ~later[:-1] | (owner[1:] != owner[:-1])]
        end = later & np.r_[~later[1:] | (owner[1:] != owner[:-1]), True]
        found.append(kept[owner[run]])
        starts.append(p[run])
        stops.append(p[end] + length)
    found = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[found], part[found], np.concatenate(starts), np.concatenate(stops))],
                                      ["doc", "part", "start", "stop"])


def _told_apart(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, part, text, row)``: ``part`` tells texts apart that share an id or have none.

    Texts are joined by ``row`` alone wherever they are needed, so that they are shuffled once.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(_FIRST))).alias("doc"),
                       F.xxhash64(text_col).alias("part"), F.col(text_col).alias("text"))
    return rows.withColumn("row", F.hash("doc", "part"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc, part, start, stop)``: byte ranges covered by strings of ``length`` bytes that occur earlier too.

    Earlier means a smaller id, or the same document and a smaller start. Ranges may overlap. A null id
    counts as the smallest. Different texts with one id, or with none, are documents of their own, in the
    order of ``part``, the text's hash.
    """
    if length < 2 * _HEAD + COVER_PERIOD:
        raise ValueError(f"length must be at least {2 * _HEAD + COVER_PERIOD}")
    # Two documents with one ``row`` share the keys to look for, which adds none that their texts lack.
    rows = _told_apart(docs, id_col, text_col)
    keys = rows.select("row", "text").mapInArrow(lambda b: _emit_keys(b, length), "key long, row int")
    shared = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_shared_keys, "row int, key long")
    wanted = shared.groupBy("row").agg(F.collect_set("key").alias("keys"))
    pieces = rows.join(wanted, "row").select("doc", "part", "text", "keys").mapInArrow(
        lambda b: _emit_pieces(b, length), "key long, doc long, part long, start long, stop long, piece binary"
    )

    def settle(batches):
        for rows in _complete_keys(batches, CHUNK_BYTES):
            yield _settle(rows, length)

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(settle, "doc long, part long, start long, stop long")


def _cut(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The text without its spans, and the number of separate stretches removed."""
    kept, at, runs = [], 0, 0
    for s in sorted(spans, key=lambda s: s["start"]):
        if s["start"] > at or not runs:
            kept.append(text[at: s["start"]])
            runs += 1
        at = max(at, s["stop"])
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes left when every string that occurs earlier in the corpus is removed;
    a cut may fall inside a character. Matches never cross documents, and strings are judged on the
    input. Null and short texts lose nothing. Rows with the same id and text are one document and are
    treated alike; other rows are judged on their own, also if they share an id or have none.
    """
    spans = repeated_spans(docs, id_col, text_col, length).groupBy(F.hash("doc", "part").alias("row")).agg(
        F.collect_list(F.struct("doc", "part", "start", "stop")).alias("spans")
    )
    rows = _told_apart(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                text = text or b""
                left, runs = _cut(text, own or [])
                out.append((len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
            n, removed, runs, digest, left = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(digest, pa.string()), pa.array(left, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    own = F.filter("spans", lambda s: (s["doc"] == F.col("doc")) & (s["part"] == F.col("part")))
    done = rows.join(spans, "row", "left").select("doc", "text", own.alias("spans")).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(int(_FIRST))))
