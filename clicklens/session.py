"""Session helpers: where jobs keep their written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs that write tables, stream checkpoints or cut lineage place their files
    below it, so every executor can reach them and they outlive lost executors.
    Only a local-mode session without a setting gets a fresh scratch folder:
    there the one machine is the whole cluster.  On a cluster the setting is
    required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "jobs write their state and checkpoints below it"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
