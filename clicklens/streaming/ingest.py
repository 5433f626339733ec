"""Continuous ingestion of delivered text lines, later copies of a file replacing earlier ones.

The stream keeps one table of parsed lines: every line of each file's latest
copy with its outcome (valid, or the reason it is not), partitioned by a hash
bucket of the file name.  Each micro-batch parses its own lines and merges
them into the buckets they touch, so the work per batch follows the batch and
the files it redelivers, not the whole table.  The typed rows and the
quarantine are filters of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.layout import LOG_LAYOUT, Layout
from clicklens.plans.landing import FILE_BUCKETS, file_bucket
from clicklens.sources import drops
from clicklens.sources.tables import merge_partitions, read_merged


def _latest_lines(frame: DataFrame) -> DataFrame:
    return drops.latest_copies(frame).dropDuplicates(["file_name", "line_no"])


def merge_line_batch(batch: DataFrame, parsed_dir: str, layout: Layout = LOG_LAYOUT, buckets: int = FILE_BUCKETS) -> None:
    """Merge one micro-batch of lines into the parsed-lines table.

    Rows of the touched buckets and of the batch are reduced to each file's
    latest copy, so a later copy drops every line of an earlier one,
    including lines it lacks.  A replayed batch merges to the same table.
    """
    parsed = drops.parse_lines(batch.select("file_name", "delivered_at", "line_no", "line"), layout)
    merge_partitions(
        parsed_dir,
        parsed.withColumn("file_bucket", file_bucket(F.col("file_name"), buckets)),
        "file_bucket",
        _latest_lines,
    )


def ingested_rows(spark, parsed_dir: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Typed labelled rows of the valid lines in the parsed-lines table."""
    return (
        read_merged(spark, parsed_dir)
        .filter(F.col("reason").isNull())
        .select("file_name", "line_no", *layout.text_fields)
    )


def quarantined_lines(spark, parsed_dir: str) -> DataFrame:
    """Invalid lines of the parsed-lines table with the reason."""
    return (
        read_merged(spark, parsed_dir)
        .filter(F.col("reason").isNotNull() & (F.col("reason") != F.lit(drops.SKIPPED)))
        .select("file_name", "line_no", "reason", "line")
    )


def start_line_ingest(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    layout: Layout = LOG_LAYOUT,
    available_now: bool = True,
    buckets: int = FILE_BUCKETS,
):
    """Start the ingestion stream into ``<out>/parsed``; returns the ``StreamingQuery``."""
    parsed_dir = f"{out}/parsed"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_line_batch(batch, parsed_dir, layout, buckets)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
