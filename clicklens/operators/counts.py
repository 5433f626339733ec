"""Value counts per (column, value) and per-column top-k ranking.

All columns share one shuffle: the table is unpivoted to ``(column_name,
value)`` and counted with a hash aggregate whose partial (map-side) step
collapses hot values before the exchange, so a value held by a third of all
rows costs one row per task, not a third of the data in one task.

Ranking keeps only the first k values per column.  The ``row_number() <= k``
filter is planned as a partial group limit before the exchange on
``column_name``, so each column's final task sees at most k rows per upstream
partition instead of every distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unpivot_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """One ``(ids..., column_name, value)`` row per cell; values as text, NULL kept."""
    cast = [F.col(c).cast("string").alias(c) for c in columns]
    return df.select(*ids, *cast).unpivot(
        ids=list(ids), values=list(columns), variableColumnName="column_name", valueColumnName="value"
    )


def value_counts(df: DataFrame, columns: Sequence[str], label: str | None = None) -> DataFrame:
    """``(column_name, value, n[, clicks])`` for every value of every column, NULL included."""
    ids = [label] if label else []
    aggs = [F.count(F.lit(1)).alias("n")]
    if label:
        aggs.append(F.sum(F.col(label).cast("bigint")).alias("clicks"))
    return unpivot_values(df, columns, ids).groupBy("column_name", "value").agg(*aggs)


def rank_values(counts: DataFrame, k: int) -> DataFrame:
    """First ``k`` values per column: count descending, value ascending (binary), NULL last."""
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """``(column_name, rank, value, n)`` for the k most frequent values of each column."""
    return rank_values(value_counts(df, columns), k).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "n"
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null values per column.

    Distinct pairs are found by a partial-aggregated shuffle on
    ``(column_name, value)``; the per-column count is a second, tiny aggregate.
    Columns without values still get a row with 0.
    """
    counted = (
        unpivot_values(df, columns)
        .filter(F.col("value").isNotNull())
        .select("column_name", "value")
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(F.broadcast(counted), "column_name", "left")
        .select("column_name", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"))
    )
