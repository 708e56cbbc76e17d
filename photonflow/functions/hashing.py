"""Seeded, partition-independent pseudo-random draws as column expressions.

A row's draw is the first 32 bits of ``md5("<seed>:<key1>:<key2>...")``.
Timestamps enter as microseconds since the epoch so that the text of a key
does not depend on a session's time format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_32 = float(2**32)


def key_text(df: DataFrame, seed: int, cols: Sequence[str]) -> Column:
    types = dict(df.dtypes)
    parts = [F.lit(str(seed))]
    for c in cols:
        if types[c].startswith("timestamp"):
            parts.append(F.unix_micros(F.col(c).cast("timestamp")).cast("string"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws(":", *parts)


def hash32(df: DataFrame, seed: int, cols: Sequence[str]) -> Column:
    """Unsigned 32-bit draw in ``[0, 2**32)`` as a bigint."""
    return F.conv(F.substring(F.md5(key_text(df, seed, cols)), 1, 8), 16, 10).cast("long")


def unit_draw(df: DataFrame, seed: int, cols: Sequence[str]) -> Column:
    """Uniform draw in ``[0, 1)``."""
    return hash32(df, seed, cols) / F.lit(TWO_32)
