"""Model-ready layouts of supervised windows, as array columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_inputs_targets(
    windows: DataFrame,
    x_cols: Sequence[str],
    y_cols: Sequence[str],
    keys: Sequence[str] = ("site_id", "cmi_ts"),
) -> DataFrame:
    """``x`` holds the look-back values oldest first, ``y`` the horizon values; nulls stay."""
    return windows.select(
        *keys,
        F.array(*[F.col(c).cast("double") for c in x_cols]).alias("x"),
        F.array(*[F.col(c).cast("double") for c in y_cols]).alias("y"),
    )


def to_sequences(packed: DataFrame, n_features: int = 1) -> DataFrame:
    """Reshape flat ``x`` into ``[timesteps][features]``."""
    f = n_features
    x = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("x") / f).cast("int") - 1),
        lambda i: F.slice(F.col("x"), i * f + 1, f),
    )
    return packed.withColumn("x", x)


def split_shapes(sequences: DataFrame, split_col: str = "split") -> DataFrame:
    """Row counts and tensor shapes per split."""
    return sequences.groupBy(split_col).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max(F.size("x")).cast("int").alias("timesteps"),
        F.max(F.size(F.element_at("x", 1))).cast("int").alias("features"),
        F.max(F.size("y")).cast("int").alias("horizon"),
    )


def has_missing(cols: Sequence[str]):
    """True when any of the columns is null or NaN."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull() | F.isnan(F.col(c))
    return cond
