"""Operational reports over the landed log: drift, lateness, repeats, click rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.expressions import event_day, event_hour
from clicklens.layout import LOG_LAYOUT, Layout

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def hourly_ctr(df: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Impressions, clicks and click rate per UTC event hour."""
    return (
        df.groupBy(event_hour(F.col(layout.event_time)).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col(layout.label) == 1).alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )


def missing_counts_by_day(df: DataFrame, columns: Sequence[str], layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Missing count and rate of every column per UTC event day (one grouped pass)."""
    per_day = df.groupBy(event_day(F.col(layout.event_time)).alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"m__{c}") for c in columns]
    )
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("missing")) for c in columns]
    return (
        per_day.select("event_day", "rows", F.explode(F.array(*structs)).alias("m"))
        .select("event_day", "m.column_name", "rows", "m.missing")
        .withColumn("missing_rate", F.col("missing") / F.col("rows"))
    )


def late_rows_by_day(df: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Rows landing more than an hour / a day after the event, and the largest delay, per day."""
    delay = F.unix_micros(F.col(layout.version)) - F.unix_micros(F.col(layout.event_time))
    return df.groupBy(event_day(F.col(layout.event_time)).alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > _MICROS_PER_HOUR).alias("late_1h"),
        F.count_if(delay > _MICROS_PER_DAY).alias("late_1d"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def repeat_rows_report(df: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Per event day: rows, impressions, exact repeats, versioned impressions, flipped labels.

    Three grouped aggregates, each with partial aggregation, so a hot
    impression id is collapsed inside every task before it is shuffled.
    """
    day = event_day(F.col(layout.event_time)).alias("event_day")
    landings = df.groupBy(day, layout.key, layout.version).agg(
        F.count(F.lit(1)).alias("copies"), F.max(layout.label).alias("label")
    )
    impressions = landings.groupBy("event_day", layout.key).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min_by("label", layout.version).alias("first_label"),
        F.max_by("label", layout.version).alias("last_label"),
    )
    return impressions.groupBy("event_day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("impressions"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("versions") > 1).alias("versioned"),
        F.count_if((F.col("first_label") == 0) & (F.col("last_label") == 1)).alias("flipped"),
    )


def unseen_category_rates(requests: DataFrame, keep: dict[str, list[str]]) -> DataFrame:
    """Per category field: requests, NULLs, and non-null values outside the train keep-set."""
    columns = list(keep)
    aggs = [F.count(F.lit(1)).alias("requests")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*keep[c])).alias(f"{c}__collapsed"),
        ]
    one = requests.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__collapsed").alias("collapsed"),
        )
        for c in columns
    ]
    return (
        one.select("requests", F.explode(F.array(*structs)).alias("r"))
        .select("r.column_name", "requests", "r.nulls", "r.collapsed")
        .withColumn("collapsed_rate", F.try_divide(F.col("collapsed").cast("double"), F.col("requests").cast("double")))
    )


def category_drift_by_day(df: DataFrame, keep: dict[str, list[str]], layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Per UTC event day and category field: rows, NULLs, and values outside the train keep-set.

    A rising collapsed rate means upstream categories drifted away from what
    the model was fitted on.  One grouped pass with two conditional counts
    per field (well inside generated-code limits), reshaped to one row per
    day and field.
    """
    columns = list(keep)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*keep[c])).alias(f"{c}__collapsed"),
        ]
    per_day = df.groupBy(event_day(F.col(layout.event_time)).alias("event_day")).agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__collapsed").alias("collapsed"))
        for c in columns
    ]
    return (
        per_day.select("event_day", "rows", F.explode(F.array(*structs)).alias("d"))
        .select("event_day", "d.column_name", "rows", "d.nulls", "d.collapsed")
        .withColumn("collapsed_rate", F.col("collapsed") / F.col("rows"))
    )
