"""Small daily summaries of every field that can be put together for any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.expressions import event_day
from clicklens.layout import LOG_LAYOUT, Layout


def daily_summaries(log: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """``event_day``, ``column_name``, non-NULL values ``n``, and sketches of ``distinct`` values and ``quantiles``.

    A sketch takes at most some 20 KB however many rows its day has.  Its error
    is about 1% for distinct values, and 1.5% of ``n`` for the rank of a
    quantile.  Days that get late rows are summarised anew; the others stay.
    """
    none = F.lit(None).cast("binary")

    def summary(c: str):
        quantiles = F.kll_sketch_agg_bigint(F.col(c).cast("long")) if c in layout.numeric else none
        return F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"), F.hll_sketch_agg(F.col(c), 14).alias("distinct"), quantiles.alias("quantiles"))

    days = log.groupBy(event_day(F.col(layout.event_time)).alias("event_day")).agg(F.array(*map(summary, layout.features)).alias("s"))
    return days.select("event_day", F.explode("s").alias("s")).select("event_day", "s.*")


def profile_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count, distinct values and median of every field for ``ranges`` of ``first_day`` to ``last_day``, from summaries alone."""
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("event_day"))
    known = F.col("n") > 0
    merged = summaries.join(days, "event_day").groupBy("column_name", "first_day", "last_day").agg(
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"),
        F.kll_merge_agg_bigint(F.when(known, F.col("quantiles"))).alias("quantiles"),
        F.count_if(known & F.col("quantiles").isNotNull()).alias("parts"),
    )
    median = F.when(F.col("parts") > 0, F.kll_sketch_get_quantile_bigint("quantiles", F.lit(0.5))).cast("int")
    return merged.select("column_name", "first_day", "last_day", "n", "distinct_values", median.alias("median"))
