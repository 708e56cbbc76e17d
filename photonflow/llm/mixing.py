"""Mixing document sources to target weights by weighted fair queueing, as DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photonflow.llm.totals import running_totals
from photonflow.session import materialize

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
#: Documents, or words, that one task orders at a time.
BUCKET_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, n_docs, target)`` from documents' ``(source, size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``budget_share`` of
    all words. A target stops at ``max_epochs`` times its source's size, and the excess goes to the
    others by weight. With sources ordered by cap per weight, the first ones stay capped: the water
    level is the budget left after them, divided by the weight left.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weigh = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    table = by_source.withColumn("weight", weigh).withColumn("cap", F.col("source_size") * float(max_epochs))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = table.withColumn("level", left / weight_left).withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.withColumn("water", level).select(
        "source", "source_size", "n_docs",
        F.least("cap", F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = WEIGHTS, budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS,
                seed: int = 7) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, source, copies)`` for every row of ``docs``.

    Each source's documents are shuffled by a seeded hash and served up to ``max_epochs`` times. A
    copy's virtual finish time is the source's words served up to its end, divided by the source's
    target. Copies are taken in order of finish time until the total budget is used up, so that
    every source stands near its target at any point. ``copies`` says how often a document is taken
    and ``taken`` how many words that makes. Null and wordless texts have size 0 and are not taken;
    repeated rows count as documents of their own. The same input gives the same mix on every run.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size"))
        .withColumn("draw", F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))),
        "sizes",
    )
    targets = materialize(source_targets(sizes, weights, budget_share, max_epochs), "targets")
    known = targets.withColumnRenamed("source", "__source")
    rows = sizes.join(F.broadcast(known) if known.count() <= 100_000 else known,
                      F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    # Draws are uniform over 64 bits, so equal ranges of them hold about equally many documents.
    parts = F.ceil(F.col("n_docs") / BUCKET_ROWS)
    shuffled = running_totals(rows, ["source"], F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * parts),
                              ["draw", "doc_id", "size"], {"before": "size"})
    copies = (
        shuffled.where("size > 0 and target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("finish", (F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size")) / F.col("target"))
    )
    budget, n = targets.agg(F.sum("target"), F.sum("n_docs")).first()
    # All sources reach finish time 1 with their targets met, so equal steps of it hold equal amounts of words.
    steps = max(1, -(-(n or 0) // BUCKET_ROWS))
    queue = running_totals(copies.withColumn("queue", F.lit(0)), ["queue"], F.floor(F.col("finish") * steps),
                           ["finish", "source", "doc_id", "epoch"], {"served": "size"})
    taken = (
        queue.where(F.col("served") + F.col("size") / 2 <= F.lit(float(budget or 0)))
        .groupBy("source", "draw", "doc_id", "size", "before").agg(F.count(F.lit(1)).alias("copies"))
    )
    key = ["source", "draw", "doc_id", "size", "before"]
    mine = taken.select(*(F.col(c).alias(f"__{c}") for c in key), "copies")
    same = F.lit(True)
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    done = shuffled.join(mine, same, "left").withColumn("copies", F.coalesce("copies", F.lit(0)))
    return done.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "copies")


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with all their columns and ``copies``, how often each is taken.

    ``settings`` are those of ``mix_sources``. Rows with the same id and source share the larger number.
    A column ``copies`` that ``docs`` already has is replaced.
    """
    taken = mix_sources(docs, id_col, text_col, source_col, **settings).where("copies > 0")
    chosen = taken.groupBy(F.col("doc_id").alias("__id"), F.col("source").alias("__source")).agg(F.max("copies").alias("__copies"))
    same = docs[id_col].eqNullSafe(chosen["__id"]) & docs[source_col].eqNullSafe(chosen["__source"])
    return docs.join(chosen, same).select(
        *(docs[c] for c in docs.columns if c != "copies"), F.col("__copies").alias("copies"))
