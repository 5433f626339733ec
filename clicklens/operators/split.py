"""The seeded train/test split and the per-split counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.expressions import split_of
from clicklens.layout import LOG_LAYOUT, SPLIT_SEED, TEST_PERCENT, Layout


def with_split(
    df: DataFrame,
    layout: Layout = LOG_LAYOUT,
    seed: int = SPLIT_SEED,
    test_percent: int = TEST_PERCENT,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') computed from the impression key.

    The rule is a pure function of the key, so this is a narrow projection: no
    shuffle, no sort, and every version or repeat of an impression lands on the
    same side.
    """
    return df.withColumn("split", split_of(F.col(layout.key), seed, test_percent))


def train_rows(df: DataFrame, layout: Layout = LOG_LAYOUT, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows whose impression falls in the train split."""
    return df.filter(split_of(F.col(layout.key), seed) == F.lit("train"))


def test_rows(df: DataFrame, layout: Layout = LOG_LAYOUT, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows whose impression falls in the test split."""
    return df.filter(split_of(F.col(layout.key), seed) == F.lit("test"))


def split_assignment(df: DataFrame, layout: Layout = LOG_LAYOUT, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per distinct impression key with its split."""
    return with_split(df.select(layout.key).distinct(), layout, seed).select(layout.key, "split")


def row_counts(df: DataFrame, layout: Layout = LOG_LAYOUT, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows per split; both splits always appear.

    One global aggregate with two conditional counts (partial counts per task,
    a single tiny final merge), reshaped to two rows.
    """
    s = split_of(F.col(layout.key), seed)
    one = df.agg(
        F.count_if(s == "train").alias("train"),
        F.count_if(s == "test").alias("test"),
    )
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("rows")),
                F.struct(F.lit("test").alias("split"), F.col("test").alias("rows")),
            )
        ).alias("r")
    ).select("r.split", "r.rows")


def label_distribution(df: DataFrame, layout: Layout = LOG_LAYOUT, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows per (split, label) pair that occurs."""
    return (
        with_split(df.select(layout.key, layout.label), layout, seed)
        .groupBy("split", layout.label)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def exact_sample(df: DataFrame, k: int, key: str, seed: int = SPLIT_SEED) -> Column:
    """A condition that holds for exactly ``k`` of the rows, a seeded random choice by their unique ``key``.

    Rows are chosen by the order of a hash.  The last chosen one is found 16
    bits of the hash at a time, from at most 65,536 counts each, so nothing is
    sorted and the choice does not depend on the order of rows.
    """
    turn = F.xxhash64(F.lit(seed), key)
    place = lambda bits: F.shiftright(turn, bits)
    chosen, inside, left = F.lit(False), F.lit(True), k
    for bits in (48, 32, 16, 0):
        if left <= 0:
            break
        counts = df.filter(inside).groupBy(place(bits).alias("at")).count().orderBy("at").collect()
        for r in counts:
            if r["count"] > left:
                break
            left -= r["count"]
        else:
            return chosen | inside
        chosen, inside = chosen | (inside & (place(bits) < r["at"])), place(bits) == r["at"]
    return chosen
