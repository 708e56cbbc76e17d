"""Compare a Spark result with DuckDB running a SQL statement of the expected result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["irradiance_readings", "photo_files", "label_maps", "video_frames", "detector_outputs"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, data_dir: str, sql: str, float_tol: float = 1e-9):
    cols, expected = duck(data_dir, sql)
    got = df.collect()
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), f"{len(g)} rows != {len(e)} expected"
    for a, b in zip(g, e):
        if a != b:
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= float_tol * max(1, abs(y)):
                    continue
                assert x == y, f"row differs: {a} != {b}"
