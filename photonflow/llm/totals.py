"""Running totals over tables of any size, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                   values: dict[str, str]) -> DataFrame:
    """Add, for each ``values`` entry ``total: column``, the sum over the key's earlier rows.

    ``bucket`` must rise with ``order``: rows are summed within (key, bucket) first, and the totals of
    earlier buckets, one small row each, are added. So only one bucket's rows meet in a task, and a
    key with a third of all rows is spread over its buckets. The row's own value is not included.
    """
    rows = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "__bucket").agg(*(F.sum(c).alias(f"__{t}") for t, c in values.items()))
    before = sums.select(
        *(F.col(k).alias(f"__key_{k}") for k in keys), F.col("__bucket").alias("__at"),
        *(F.coalesce(F.sum(f"__{t}").over(outer), F.lit(0)).alias(f"__{t}") for t in values),
    )
    same = F.col("__bucket").eqNullSafe(F.col("__at"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__key_{k}"))
    within = rows.withColumns({t: F.coalesce(F.sum(c).over(inner), F.lit(0)) for t, c in values.items()})
    return within.join(before, same).select(*df.columns, *((F.col(t) + F.col(f"__{t}")).alias(t) for t in values))
