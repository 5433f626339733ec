"""Structured Streaming jobs: ingestion, de-duplication, running counts and scoring.

Every job takes a streaming DataFrame, a target folder and a checkpoint
folder.  Progress lives in the checkpoint, so a stopped job restarts where it
left off; sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers whose output is keyed by the micro-batch id, so a replayed batch
rewrites the same output instead of adding to it.
"""
