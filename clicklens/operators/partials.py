"""Combining per-task partial results on executors before they reach the driver.

Arrow-batch operators emit one row of partial results per task.  With many
tasks, those rows are merged once more on executors: they are spread over
about the square root of their number of groups, each group is merged by the
same function, and only one row per group reaches the driver.  The merge
function must be associative and must accept and return the same schema.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

# Above this many partial rows, add one merge level on executors.
TREE_THRESHOLD = 256


def collect_merged(
    partials: DataFrame, merge_batches: Callable[[Iterator], Iterator], schema: str, partitions: int | None = None
) -> list:
    """Collect ``partials`` after an extra executor-side merge when they are many."""
    parts = partitions or partials.rdd.getNumPartitions()
    if parts > TREE_THRESHOLD:
        groups = max(1, int(math.ceil(math.sqrt(parts))))
        partials = partials.repartition(groups).mapInArrow(merge_batches, schema)
    return partials.collect()


def total(partials: RDD, start: np.ndarray) -> np.ndarray:
    """``start`` plus the arrays of all tasks, which are first added up on executors when they are many."""
    if partials.getNumPartitions() > TREE_THRESHOLD:
        return start + partials.treeReduce(np.add)
    return sum(partials.collect(), start)
