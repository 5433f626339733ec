"""Shards of nearly equal bytes that keep equal texts together, by a minimax contiguous partition."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.totals import running_total

GROUP_BITS = 16  # at most 65,536 atomic groups reach the driver, whatever the number of texts


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of shards 1, 2, ... of the contiguous partition with the smallest largest shard.

    Binary search finds the smallest capacity; a candidate is feasible if
    filling shard after shard up to it places all groups.  A second search finds
    the largest size that all shards can reach within that capacity, so one
    heavy group leaves no shard empty that others could fill.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])

    def fill(capacity: int) -> np.ndarray:
        cuts = [0]
        for _ in range(shards):
            cuts.append(int(np.searchsorted(ends, ends[cuts[-1]] + capacity, "right")) - 1)
        return np.array(cuts)

    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(middle)[-1] == len(sizes) else (middle + 1, high)
    capacity, n = low, len(sizes)
    first = np.searchsorted(ends, ends - capacity, "left")

    def reached(least: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Where a shard that ends at each place can start at the latest, and the places where shard after shard can end."""
        last = np.maximum(first, np.minimum(np.searchsorted(ends, ends - least, "right"), np.arange(1, n + 2)))
        places = [np.arange(n + 1) == 0]
        for _ in range(shards):
            before = np.concatenate([[0], np.cumsum(places[-1])])
            places.append(before[last] > before[first])
        return last, places

    low, high = 0, int(ends[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if reached(middle)[1][-1][n] else (low, middle - 1)
    last, places = reached(low)
    cuts = [n]
    for k in range(shards - 1, 0, -1):
        at = cuts[-1]
        starts = first[at] + np.flatnonzero(places[k][first[at] : last[at]])
        cuts.append(int(starts[np.abs(ends[starts] - ends[at] * (k / (k + 1))).argmin()]))
    return np.array(cuts[:0:-1], np.int64)


def assign_shards(docs: DataFrame, shards: int = 8, size: str = "size", text_hash: str = "text_hash", doc_id: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Texts are ordered by hash, and the leading bits of the hash make the atomic
    groups, so equal texts always share a shard.  ``docs`` is read three times.

    Odd input: a NULL hash counts as 0.  Rows that repeat get slots of their
    own.  An empty table gives an empty result.  Columns that are already named
    ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    group = F.shiftright(F.coalesce(text_hash, F.lit(0)), 64 - GROUP_BITS).cast("int") + (1 << GROUP_BITS - 1)
    totals = docs.groupBy(group.alias("g")).agg(F.sum(size).alias("n")).orderBy("g").toPandas()
    shard = F.lit(0)
    if len(totals):
        places = totals["g"].to_numpy()
        for cut in minimax_cuts(totals["n"].to_numpy(np.int64), shards):
            if cut < len(places):
                shard = shard + (group >= int(places[cut])).cast("int")
    turn = F.xxhash64(F.col(doc_id), F.col(text_hash))
    out = running_total(docs.withColumn("shard", shard).withColumn("_turn", turn), ["shard"], "_turn", F.lit(1), "slot", most_keys=shards)
    return out.withColumn("slot", F.col("slot") - 1).drop("_turn")


def sharded_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; all other columns stay as they are, whatever their names."""
    docs = docs.drop("shard", "slot")
    rows = with_size_and_hash(docs.select(F.struct("*").alias("doc"), "doc_id", "text")).drop("text")
    return assign_shards(rows, shards).select("doc.*", "shard", "slot")


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1) and ``text_hash``; NULL reads as an empty text."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("size", F.octet_length(text).cast("long") + 1).withColumn("text_hash", F.xxhash64(text))
