"""Running totals over keys of any size, without one task per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def running_total(df: DataFrame, keys: list[str], order: str, value: Column, name: str, most_keys: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to this one, in the order of ``order``.

    ``order`` holds evenly spread 64-bit hashes.  Their top bits cut every key
    into slices; the slices' sums are added up first, so a key with a third of
    all rows is summed by thousands of tasks.  NULL keys form a key of their own.
    Where the caller can bound the number of keys, ``most_keys`` bounds the sums
    too; up to a million of them are broadcast, which saves moving the rows once.
    """
    part = df.withColumn("_slice", F.shiftright(order, 52)).withColumn("_value", value)
    sums = part.groupBy(*keys, "_slice").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_slice").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    if most_keys and most_keys * SLICES <= 1_000_000:
        sums = F.broadcast(sums)
    same = F.col("_slice") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return part.join(sums, same).withColumn(name, F.col("_before") + F.sum("_value").over(inside)).drop("_slice", "_value", "_at", "_before", *(f"_{k}" for k in keys))
