"""Streaming scoring of requests with a saved model and preparation state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklens.layout import LOG_LAYOUT, Layout
from clicklens.plans.modeling import load_model, score_rows


def start_scoring(
    requests: DataFrame, model_dir: str, out: str, checkpoint: str, layout: Layout = LOG_LAYOUT, available_now: bool = True
):
    """Score every request with the model saved in ``model_dir``; append to a parquet table.

    The model is loaded once; scoring is a stateless projection, and the file
    sink with its checkpoint writes every request exactly once across restarts.
    """
    spark = requests.sparkSession
    state, weights = load_model(spark, model_dir)
    scored = score_rows(requests, state, weights, [layout.key])
    writer = scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode(
        "append"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
