"""A click model that keeps learning while the log streams in.

The log must arrive in landing order.  The rows of its first UTC day fit the
feature preparation, which then stays fixed.  Every UTC hour of landing times,
the first day's included, is scored with the weights learnt so far, and then
moves them by one ridge gradient step.

All rows of an hour meet the same weights, so its loss and gradient are sums
over rows.  These sums are kept for the hour that is still open and grow with
each micro-batch; how the log is cut into batches changes nothing.  Below
``out`` lie:

- ``first-day/v=<batch>``: rows of the first day, until a later row closes it;
- ``state``: the fitted preparation;
- ``hours/v=<batch>``: the hours a batch touched, with their sums and weights;
- ``model/v=<batch>``: the newest weights with the names of their features.

A batch starts from the newest hour of the batches before it and writes its
hours last, so one that stops half-way is simply run again.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.expressions import event_day, event_hour
from clicklens.layout import LOG_LAYOUT, Layout
from clicklens.operators.features import PreparedState, fit_preparation
from clicklens.plans.modeling import model_frame
from clicklens.plans.training import full_pass, penalty_gradient, training_table
from clicklens.sources.tables import committed_versions

HOURS = "hour long, rows long, loss_sum double, gradient array<double>, before array<double>, weights array<double>"


def _versions(spark: SparkSession, folder: str, before: int) -> list[str]:
    return [f"{folder}/v={v}" for v in committed_versions(spark, folder) if v < before]


def _learn(rows: DataFrame, state: PreparedState, last: Row | None, layout: Layout, rate: float, penalty: float) -> list[Row]:
    """Take the hours of ``rows`` in order, going on from the ``last`` hour learnt."""
    hour = F.unix_micros(event_hour(F.col(layout.version)))
    table = training_table(rows, state, F.lit(True), F.col(layout.label), hour).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        hours = sorted(r[0] for r in table.select("part").distinct().collect())
        if last and hours and hours[0] < last.hour:
            raise ValueError("rows must arrive in landing order, got some from an hour that is already closed")
        out = []
        for h in hours:
            again = last is not None and last.hour == h
            before = np.asarray(last.before if again else last.weights if last else np.zeros(state.width + 1))
            sums = full_pass(table.filter(F.col("part") == h), state, before)
            n, loss, gradient = sums["train_n"], sums["train_loss"], sums["grad"]
            if again:
                n, loss, gradient = n + last.rows, loss + last.loss_sum, gradient + np.asarray(last.gradient)
            weights = before - rate * (gradient / n + penalty_gradient(before, "ridge", penalty))
            last = Row(hour=h, rows=n, loss_sum=loss, gradient=gradient.tolist(), before=before.tolist(), weights=weights.tolist())
            out.append(last)
        return out
    finally:
        table.unpersist()


def _fit(rows: DataFrame, layout: Layout) -> PreparedState:
    return fit_preparation(rows, layout, exact_medians=True, skip_empty=True)


def learn_batch(batch: DataFrame, batch_id: int, out: str, layout: Layout = LOG_LAYOUT, rate: float = 0.1, penalty: float = 0.001) -> None:
    """Learn from one micro-batch; the same batch again gives the same files."""
    spark = batch.sparkSession
    batch = batch.select(layout.version, layout.label, *layout.features)
    learnt = _versions(spark, f"{out}/hours", batch_id)
    if learnt:
        state = PreparedState.load(spark, f"{out}/state")
        last = spark.read.parquet(learnt[-1]).orderBy(F.desc("hour")).first()
    else:
        earlier = [spark.read.parquet(p) for p in _versions(spark, f"{out}/first-day", batch_id)[:1]]
        day = event_day(F.col(layout.version))
        first = (earlier or [batch])[0].agg(F.min(day)).first()[0]
        if first is None:
            return
        batch.filter(day <= F.lit(first)).write.mode("overwrite").parquet(f"{out}/first-day/v={batch_id}")
        batch = batch.filter(day > F.lit(first))
        if batch.isEmpty():
            return
        first_day = spark.read.parquet(*_versions(spark, f"{out}/first-day", batch_id + 1))
        state, last = _fit(first_day, layout), None
        state.save(spark, f"{out}/state")
        batch = first_day.unionByName(batch)
    hours = _learn(batch, state, last, layout, rate, penalty)
    if hours:
        model_frame(spark, state, hours[-1].weights).coalesce(1).write.mode("overwrite").parquet(f"{out}/model/v={batch_id}")
        spark.createDataFrame(hours, HOURS).coalesce(1).write.mode("overwrite").parquet(f"{out}/hours/v={batch_id}")


def start_learning(landed: DataFrame, out: str, checkpoint: str, layout: Layout = LOG_LAYOUT, available_now: bool = True):
    """Start the stream; read its hours with ``learnt_hours`` and its newest model with ``read_current(spark, f"{out}/model")``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        learn_batch(batch, batch_id, out, layout)

    writer = landed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def learnt_hours(spark: SparkSession, out: str, layout: Layout = LOG_LAYOUT, rate: float = 0.1, penalty: float = 0.001) -> DataFrame:
    """One row per hour landed so far: ``hour_start``, ``rows``, mean ``loss`` before its step, ``weights`` after it.

    The newest hour counts what has landed of it.  While the first day is still
    open, its hours are worked out from its rows so far.
    """
    if paths := [f"{out}/hours/v={v}" for v in committed_versions(spark, f"{out}/hours")]:
        # rows of an hour only grow in number from batch to batch
        newest = Window.partitionBy("hour").orderBy(F.desc("rows"))
        hours = spark.read.parquet(*paths).withColumn("_n", F.row_number().over(newest)).filter("_n = 1")
    else:
        stored = [f"{out}/first-day/v={v}" for v in committed_versions(spark, f"{out}/first-day")]
        first_day = spark.read.parquet(*stored) if stored else None
        hours = spark.createDataFrame(_learn(first_day, _fit(first_day, layout), None, layout, rate, penalty) if stored else [], HOURS)
    return hours.select(F.timestamp_micros("hour").alias("hour_start"), "rows", (F.col("loss_sum") / F.col("rows")).alias("loss"), "weights")
