"""Repeatable splits that do not depend on partitioning or row order.

``sample_exact`` picks exactly ``round(fraction * n)`` rows (halves to even) per
group: rows are ordered by a seeded hash of their key, and the cut point is
found from a 65,536-bucket histogram of the hash's top 16 bits, so only the
rows of one boundary bucket are ever ranked together.  No global sort and no
single-task window over the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photonflow.functions.hashing import hash32, unit_draw
from photonflow.session import materialize


def sample_exact(
    df: DataFrame,
    key_cols: Sequence[str],
    fraction: float = 0.8,
    seed: int = 200,
    by: Sequence[str] = (),
    split_col: str = "split",
    labels: tuple[str, str] = ("train", "test"),
    store: bool = True,
) -> DataFrame:
    """Add ``split``: ``labels[0]`` for exactly ``round(fraction * n)`` rows of each group.

    The hashed input is read three times (histogram, boundary ranks, final cut); with ``store``
    it is written once to the shared checkpoint folder instead of recomputing its plan.
    """
    by = list(by)
    key_cols = list(key_cols)
    grp = by or ["__one"]
    h = df.withColumn("__h", hash32(df, seed, key_cols))
    if not by:
        h = h.withColumn("__one", F.lit(0))
    h = h.withColumn("__hi", F.shiftright("__h", 16))
    if store:
        h = materialize(h, "sample-exact-input")

    hist = h.groupBy(*grp, "__hi").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*grp).orderBy("__hi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(
        *grp, "__hi", "__c",
        F.sum("__c").over(w).alias("__cum"),
        F.sum("__c").over(Window.partitionBy(*grp)).alias("__n"),
    ).withColumn("__k", F.bround(F.lit(float(fraction)) * F.col("__n"), 0).cast("long"))
    # The bucket where the running count first reaches k, and how many of its rows are taken.
    boundary = hist.filter((F.col("__cum") >= F.col("__k")) & (F.col("__cum") - F.col("__c") < F.col("__k")))
    boundary = boundary.select(*grp, F.col("__hi").alias("__bhi"), (F.col("__k") - F.col("__cum") + F.col("__c")).alias("__need"))

    order = ["__h", *key_cols]
    in_bucket = h.join(boundary, grp).filter(F.col("__hi") == F.col("__bhi"))
    rank = F.row_number().over(Window.partitionBy(*grp).orderBy(*order))
    cut = (
        in_bucket.select(*grp, *order, "__bhi", "__need", rank.alias("__r"))
        .filter(F.col("__r") == F.col("__need"))
        .select(*grp, "__bhi", F.struct(*order).alias("__cut"))
    )
    # Groups with k = 0 have no boundary row: every row is the second label.
    joined = h.join(F.broadcast(cut) if not by else cut, grp, "left")
    take = F.col("__cut").isNotNull() & (
        (F.col("__hi") < F.col("__bhi"))
        | ((F.col("__hi") == F.col("__bhi")) & (F.struct(*order) <= F.col("__cut")))
    )
    return joined.withColumn(split_col, F.when(take, F.lit(labels[0])).otherwise(F.lit(labels[1]))).select(
        *df.columns, split_col
    )


def split_by_draw(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float = 0.9,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Independent Bernoulli split per row: ``train`` with probability ``train_fraction``,
    fixed by seed and key (approximate sizes, as ``randomSplit`` gives)."""
    return df.withColumn(
        split_col,
        F.when(unit_draw(df, seed, key_cols) < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test")),
    )


def holdout(windows: DataFrame, train: DataFrame, on: Sequence[str] = ("site_id", "cmi_ts")) -> DataFrame:
    """Windows whose key is not among the training keys."""
    return windows.join(train.select(*on), list(on), "left_anti")
