"""Jobs over raw text drops and the landed log: ingestion, merges, and operational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.expressions import event_day
from clicklens.layout import LOG_LAYOUT, Layout
from clicklens.operators import monitoring, split
from clicklens.operators.features import fit_keep_sets
from clicklens.plans.profiling import click_log
from clicklens.session import run_dir
from clicklens.sources import drops, landed
from clicklens.sources.tables import merge_partitions, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def _layout(spark: SparkSession, folder: str) -> Layout:
    return Layout.from_schema_table(read_table(spark, folder, "log_schema"))


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored line as 40 positional string fields f0..f39."""
    return drops.scan_positional(_lines(spark, folder), 40)


def rename_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored line as string fields named by the layout table."""
    layout = _layout(spark, folder)
    return drops.scan_positional(_lines(spark, folder), names=list(layout.text_fields))


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Label and integer fields of every stored line as 32-bit integers."""
    return drops.cast_numeric(_lines(spark, folder), LOG_LAYOUT)


FILE_BUCKETS = 64


def file_bucket(file_name, buckets: int = FILE_BUCKETS):
    """Hash bucket of a delivered file; the landed-lines table is partitioned by it.

    ``buckets`` belongs to a table and must not change later.  A merge rewrites
    the buckets its files fall in, so give a large table several times as many
    buckets as a merge brings files.
    """
    return F.pmod(F.xxhash64(file_name), F.lit(buckets)).cast("int")


def merge_redeliveries(spark: SparkSession, folder: str, table_dir: str | None = None, buckets: int = FILE_BUCKETS) -> DataFrame:
    """Upsert the delivered lines into a landed-lines table keyed by (file, line number).

    The latest copy of each file replaces every line of earlier copies.  The
    table is partitioned by a hash bucket of the file name, so a merge rewrites
    only the buckets holding files it delivers; merging the same lines again
    changes nothing.
    """
    table_dir = table_dir or run_dir(spark, "landed-lines")
    lines = _lines(spark, folder).select("file_name", "delivered_at", "line_no", "line")
    merged = merge_partitions(
        table_dir,
        lines.withColumn("file_bucket", file_bucket(F.col("file_name"), buckets)),
        "file_bucket",
        lambda frame: drops.merge_redeliveries(frame)
        .dropDuplicates(["file_name", "line_no"])
        .withColumn("file_bucket", file_bucket(F.col("file_name"), buckets)),
    )
    return merged.select("file_name", "delivered_at", "line_no", "line")


def ingest_log_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed labelled rows of the latest copy of every file; invalid lines go to a quarantine table.

    Both tables are overwritten as a whole, so a rerun on the same input gives
    the same tables.
    """
    return drops.write_ingested(_lines(spark, folder), _layout(spark, folder), out or run_dir(spark, "ingest"))


def load_text_files(spark: SparkSession, path: str, layout: Layout, out: str | None = None) -> DataFrame:
    """Typed labelled rows of a folder of tab-separated text files, or of one file; invalid lines go to a quarantine table.

    ``modeling.train_text_files`` trains from the same path.
    """
    return drops.write_ingested(drops.read_text_files(spark, path), layout, out or run_dir(spark, "loaded"))


def quarantine_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of latest copies that cannot become labelled rows, with the reason."""
    return drops.quarantine_lines(_lines(spark, folder), _layout(spark, folder))


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered or announced file checked against the manifest."""
    return drops.validate_deliveries(_lines(spark, folder), read_table(spark, folder, "deliveries"))


def upsert_click_log(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the landed log into a current-impressions table: latest landing per impression wins.

    The table is partitioned by UTC event day.  A merge rewrites the days its
    rows belong to and the days that already hold one of its impressions, so a
    corrected event time leaves one row.  Merging the same rows again changes
    nothing.
    """
    table_dir = table_dir or run_dir(spark, "current-impressions")
    updates = click_log(spark, folder)
    columns = updates.columns
    merged = merge_partitions(
        table_dir,
        updates.withColumn("event_day", event_day(F.col("event_time"))),
        "event_day",
        lambda frame: landed.latest_versions(frame.select(*columns)).withColumn("event_day", event_day(F.col("event_time"))),
        key="impression_id",
    )
    return merged.select(*columns)


def hourly_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click rate per event hour over current impressions."""
    log = click_log(spark, folder).select("impression_id", "event_time", "ingest_time", "Label")
    return monitoring.hourly_ctr(landed.latest_versions(log))


def missing_counts_by_day(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Missing rate of every feature field per event day."""
    return monitoring.missing_counts_by_day(click_log(spark, folder), layout.features, layout)


def late_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Late-landing rows and the largest delay per event day."""
    return monitoring.late_rows_by_day(click_log(spark, folder))


def repeat_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats, later versions and flipped labels per event day."""
    return monitoring.repeat_rows_report(click_log(spark, folder))


def unseen_category_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scoring requests whose category falls outside the train keep-set, per field."""
    keep, _ = fit_keep_sets(split.train_rows(click_log(spark, folder)))
    return monitoring.unseen_category_rates(read_table(spark, folder, "unlabelled_log"), keep)


def category_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of landed rows per event day whose category falls outside the train keep-set, per field."""
    log = click_log(spark, folder)
    keep, _ = fit_keep_sets(split.train_rows(log))
    return monitoring.category_drift_by_day(log, keep)
