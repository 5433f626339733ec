"""Streaming de-duplication of landed impressions: the first arrival of every id wins.

Each micro-batch is reduced to the earliest landing of every id it holds (a
``min_by`` aggregate, collapsed inside every task before its shuffle), then
anti-joined with the ids of all rows written before, however long ago they
landed.  Only the id column of the earlier output is read.  The output is one
folder per micro-batch (``batch=<id>``), written with overwrite, so a batch
replayed after a failure replaces its own earlier attempt and never duplicates
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.layout import LOG_LAYOUT, Layout
from clicklens.sources import landed


def _written_batches(spark: SparkSession, out: str, before: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    paths = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and name[6:].isdigit() and int(name[6:]) < before:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                paths.append(status.getPath().toString())
    if not paths:
        return None
    return spark.read.parquet(*paths)


def dedupe_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, out: str, layout: Layout = LOG_LAYOUT
) -> None:
    """Write the first arrivals of one micro-batch that were not written before."""
    first = landed.first_arrivals(batch, layout)
    earlier = _written_batches(spark, out, batch_id)
    if earlier is not None:
        first = first.join(earlier.select(layout.key), layout.key, "left_anti")
    first.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")


def start_dedupe(
    landed_stream: DataFrame,
    out: str,
    checkpoint: str,
    layout: Layout = LOG_LAYOUT,
    available_now: bool = True,
):
    """Start the de-duplication stream; read the result with ``spark.read.parquet(out)``."""
    spark = landed_stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        dedupe_batch(spark, batch, batch_id, out, layout)

    writer = landed_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
