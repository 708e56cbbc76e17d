"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photonflow.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Expects every link from the larger node ``a`` to the smaller node ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two long columns, ``a`` and ``b``).

    ``component`` is the smallest node that can be reached. Alternates large-star and small-star
    contraction until nothing moves; each round is written to the shared checkpoint folder, so lost
    executors cost one round at most. Links are only joined and pre-aggregated, never gathered per
    node, so a node with very many links is no hot group. Self-links and null ends are ignored, and
    a table without links gives no rows.
    """
    ends = links.toDF("a", "b").where("a != b")
    state = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, _digest(state)
    while now[0] and now != before:
        state = materialize(_small_star(_large_star(state)), "links")
        before, now = now, _digest(state)
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select("b", "b").distinct()
    )
