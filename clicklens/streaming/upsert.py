"""Continuous merge of landed rows into the current-impressions table.

Each micro-batch is merged into the day partitions that its rows or earlier
versions of them belong to, keeping the latest landing per impression, so late clicks overwrite earlier labels as they arrive.  A
replayed batch merges to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.expressions import event_day
from clicklens.layout import LOG_LAYOUT, Layout
from clicklens.sources import landed
from clicklens.sources.tables import merge_partitions


def merge_landed_batch(batch: DataFrame, table_dir: str, layout: Layout = LOG_LAYOUT) -> None:
    """Merge one micro-batch of landed rows into the day-partitioned current table."""
    columns = batch.columns

    def latest(frame: DataFrame) -> DataFrame:
        current = landed.latest_versions(frame.select(*columns), layout)
        return current.withColumn("event_day", event_day(F.col(layout.event_time)))

    merge_partitions(
        table_dir,
        batch.withColumn("event_day", event_day(F.col(layout.event_time))),
        "event_day",
        latest,
        key=layout.key,
    )


def start_upsert(landed_stream: DataFrame, table_dir: str, checkpoint: str, layout: Layout = LOG_LAYOUT, available_now: bool = True):
    """Start the merge stream; read the table with ``read_merged(spark, table_dir)``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_landed_batch(batch, table_dir, layout)

    writer = landed_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
