"""Profiling jobs over the train split of a landed click log.

Each function takes the session and the folder holding the tables and returns
a DataFrame; ``profile_job`` runs the whole profile and writes every section
as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.layout import LOG_LAYOUT, Layout
from clicklens.operators import counts, dependence, profile, split
from clicklens.operators.summaries import daily_summaries, profile_ranges
from clicklens.session import run_dir
from clicklens.sources.landed import latest_versions
from clicklens.sources.tables import read_table, stored

CLICK_LOG = "click_log"


def click_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLICK_LOG)


def train_split(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    return split.train_rows(click_log(spark, folder), layout)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """One row per impression id with its split."""
    return split.split_assignment(click_log(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per split."""
    return split.row_counts(click_log(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (split, label)."""
    return split.label_distribution(click_log(spark, folder))


def describe_numeric(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Count, mean, sample deviation, min and max of every integer field and the label."""
    return profile.describe_numeric(train_split(spark, folder), [*layout.numeric, layout.label])


def median_numeric(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Approximate median of every integer field."""
    return profile.median_numeric(train_split(spark, folder), layout.numeric)


def median_numeric_exact(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Exact lower median of every integer field."""
    return profile.median_numeric_exact(train_split(spark, folder), layout.numeric)


def distinct_counts(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Exact distinct non-null values of every feature field."""
    return counts.distinct_counts(train_split(spark, folder), layout.features)


def approx_distinct_counts(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values of every feature field."""
    return profile.approx_distinct_counts(train_split(spark, folder), layout.features)


def missing_counts(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Missing values of the label and every feature field."""
    return profile.missing_counts(train_split(spark, folder), [layout.label, *layout.features])


def column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Name and type of every column of the click log."""
    return profile.column_types(click_log(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows with no missing value."""
    return profile.drop_incomplete(train_split(spark, folder))


def complete_case_summary(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Count, mean, deviation, min and max of the label over complete train rows."""
    return profile.summarize(profile.drop_incomplete(train_split(spark, folder)), layout.label)


def histogram(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT, bins: int = 15) -> DataFrame:
    """Equal-width histograms of every integer field and the label."""
    return profile.histogram(train_split(spark, folder), [*layout.numeric, layout.label], bins)


def correlation_matrix(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Pairwise-complete Pearson correlation of the label and the integer fields."""
    return profile.correlation_matrix(train_split(spark, folder), [layout.label, *layout.numeric])


def rank_correlation(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Pairwise-complete Spearman correlation of the label and the integer fields."""
    return dependence.rank_correlation(train_split(spark, folder), [layout.label, *layout.numeric])


def category_dependence(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """How far each category field and the label determine each other, over current train impressions."""
    current = latest_versions(click_log(spark, folder), layout)
    columns = [layout.label, *layout.categorical]
    train = split.train_rows(current, layout).select(*columns)
    return dependence.category_dependence(stored(train, "train-categories"), columns)


def profile_any_days(spark: SparkSession, folder: str, out: str | None = None, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Counts, distinct values and medians of every field for every range of days, from stored daily summaries."""
    out = out or run_dir(spark, "daily-summaries")
    daily_summaries(click_log(spark, folder), layout).write.mode("overwrite").partitionBy("event_day").parquet(out)
    summaries = spark.read.parquet(out)
    days = summaries.select("event_day").distinct()
    ranges = days.select(F.col("event_day").alias("first_day")).join(days.select(F.col("event_day").alias("last_day")), F.col("first_day") <= F.col("last_day"))
    return profile_ranges(summaries, ranges)


def top_values(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT, k: int = 20) -> DataFrame:
    """The 20 most frequent values of the first eleven integer fields."""
    return counts.top_values(train_split(spark, folder), layout.numeric[:11], k)


def top_counts(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT, k: int = 3) -> DataFrame:
    """Counts of the three most frequent values of every feature field."""
    return counts.top_values(train_split(spark, folder), layout.features, k).select("column_name", "rank", "n")


def approx_top_values(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Category values holding at least 1% of train rows."""
    return profile.approx_top_values(train_split(spark, folder), layout.categorical, 0.01)


def preview_rows(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """The first five rows in impression order."""
    return profile.preview_rows(click_log(spark, folder), [layout.key, layout.version], 5)


def ctr_by_category(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Impressions, clicks and click rate of every value of every category field."""
    return profile.ctr_by_category(train_split(spark, folder), layout.categorical, layout.label)


def unpivot_categories(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """One row per category cell: impression, landing time, column name and value."""
    return counts.unpivot_values(click_log(spark, folder), layout.categorical, [layout.key, layout.version])


def profile_job(spark: SparkSession, folder: str, out: str | None = None, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """The whole profile of the train split, written as one table partitioned by section.

    Sections: row and label counts per split, column types, describe, medians,
    top values and counts, distinct and missing counts, complete-case label
    summary, histograms and correlations.  Each section scans only the columns
    it needs, so no copy of the log is kept.  One value-count table, written
    beside the profile, serves top values, top counts and distinct counts; the
    histogram reuses the described min and max.  Returns every number in one
    long table ``(section, column_name, item, value)`` read back from the
    written sections.
    """
    out = out or run_dir(spark, "profile")
    log = click_log(spark, folder)
    train = split.train_rows(log, layout)
    numeric_label = [*layout.numeric, layout.label]
    # One scan of the log: rows per (split, label); the per-split totals follow from it.
    labels = split.label_distribution(log, layout).collect()
    totals = {"train": 0, "test": 0}
    for r in labels:
        totals[r.split] += r.rows
    sections: dict[str, DataFrame] = {
        "row_counts": spark.createDataFrame(
            [(None, k, float(v)) for k, v in totals.items()], "column_name string, item string, value double"
        ),
        "label_distribution": spark.createDataFrame(
            [(r.split, str(r[layout.label]), float(r.rows)) for r in labels],
            "column_name string, item string, value double",
        ),
        "column_types": profile.column_types(log).select(
            "column_name", F.col("data_type").alias("item"), F.col("position").cast("double").alias("value")
        ),
    }
    desc_rows = profile.describe_numeric(train, numeric_label).collect()
    desc = spark.createDataFrame(desc_rows, "column_name string, n bigint, mean double, stddev double, min double, max double")
    sections["describe"] = desc.unpivot(["column_name"], ["n", "mean", "stddev", "min", "max"], "item", "value") \
        .select("column_name", "item", F.col("value").cast("double").alias("value"))
    sections["median"] = profile.median_numeric(train, layout.numeric).select(
        "column_name", F.lit("median").alias("item"), F.col("median").alias("value")
    )
    # One value-count shuffle serves the top values, the top counts and the distinct counts.
    counts.value_counts(train, layout.features).write.mode("overwrite").parquet(f"{out}-value-counts")
    value_counts = spark.read.parquet(f"{out}-value-counts")
    top20 = counts.rank_values(value_counts.filter(F.col("column_name").isin(*layout.numeric[:11])), 20)
    sections["top_values"] = top20.select(
        "column_name", F.concat_ws(":", F.col("rank").cast("string"), F.coalesce("value", F.lit("NULL"))).alias("item"),
        F.col("n").cast("double").alias("value"),
    )
    sections["top_counts"] = counts.rank_values(value_counts, 3).select(
        "column_name", F.col("rank").cast("string").alias("item"), F.col("n").cast("double").alias("value")
    )
    sections["distinct"] = (
        value_counts.filter(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select("column_name", F.lit("distinct").alias("item"), "value")
    )
    sections["missing"] = profile.missing_counts(train, [layout.label, *layout.features]).select(
        "column_name", F.lit("missing").alias("item"), F.col("missing").cast("double").alias("value")
    )
    sections["complete_case"] = profile.summarize(profile.drop_incomplete(train), layout.label).unpivot(
        [], ["n", "mean", "stddev", "min", "max"], "item", "value"
    ).select(F.lit(layout.label).alias("column_name"), "item", F.col("value").cast("double").alias("value"))
    bounds = {r.column_name: (r.min, r.max) for r in desc_rows}
    sections["histogram"] = profile.histogram(train, numeric_label, 15, bounds).select(
        "column_name", F.col("bin").cast("string").alias("item"), F.col("n").cast("double").alias("value")
    )
    sections["correlation"] = profile.correlation_matrix(train, [layout.label, *layout.numeric]).select(
        "col_a", "col_b", "r"
    ).select(F.col("col_a").alias("column_name"), F.col("col_b").alias("item"), F.col("r").alias("value"))
    profile_table = None
    for name, frame in sections.items():
        part = frame.select(F.lit(name).alias("section"), "column_name", "item", F.col("value").cast("double"))
        profile_table = part if profile_table is None else profile_table.unionByName(part)
    profile_table.repartition(1).write.mode("overwrite").partitionBy("section").parquet(out)
    return spark.read.parquet(out).select("section", "column_name", "item", "value")
