"""Token counts of the documents in flat token files that have no index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.storage import stored

GROUP = 1024  # blocks whose totals are added up by one task


def _open(path: str) -> pa.NativeFile:
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path))
    system, name = fs.FileSystem.from_uri(uri)
    return system.open_input_file(name)


def scan_separators(spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = 4_000_000) -> DataFrame:
    """Blocks of all files below ``path`` with the places of their separators.

    Files hold little-endian unsigned ids of ``width`` bytes.  Only the file
    list comes from the driver; every task reads its own byte ranges, with one
    vectorised comparison for each.  The end of a file closes a document that
    no separator closed.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", (F.col("length") / width).alias("exact")).withColumn("tokens", F.floor("exact"))
    blocks = files.filter("exact > 0").select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("exact") - 1) / block_tokens))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, exact, tokens, block in zip(*(c.to_pylist() for c in batch.columns)):
                if exact != tokens:
                    raise ValueError(f"{path} ends within a token")
                start = block * block_tokens
                with _open(path) as f:
                    ids = np.frombuffer(f.read_at(min(block_tokens, tokens - start) * width, start * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + start
                if start + len(ids) == tokens and ids[-1] != separator:
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ends"])

    return blocks.select("path", "exact", "tokens", "block").repartition("path", "block").mapInArrow(scan, "path string, block long, ends array<long>")


def document_lengths(blocks: DataFrame) -> DataFrame:
    """``path``, ``document`` (from 0), ``first_token`` and ``n_tokens`` of every document, separators left out.

    A prefix scan carries two numbers into each block: how many documents ended
    before it and where the last of them did.  Groups of blocks are summed
    first, so no task sees all blocks of a large file.

    Odd input: separators in a row enclose documents of 0 tokens; an empty file
    or folder has none; a document may span any number of blocks.
    """
    blocks = stored(blocks.withColumn("group", F.floor(F.col("block") / GROUP)), "separator-blocks")
    n, last = F.size("ends"), F.array_max("ends")
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    groups = blocks.groupBy("path", "group").agg(F.sum(n).alias("n"), F.max(last).alias("last"))
    groups = groups.select("path", "group", F.coalesce(F.sum("n").over(before("path", "group")), F.lit(0)).alias("n0"), F.coalesce(F.max("last").over(before("path", "group")), F.lit(-1)).alias("last0"))
    inside = before("path", "group", "block")
    carried = blocks.withColumn("n1", F.coalesce(F.sum(n).over(inside), F.lit(0))).withColumn("last1", F.coalesce(F.max(last).over(inside), F.lit(-1))).join(groups, ["path", "group"])
    start = F.greatest("last0", "last1") + 1
    ends = carried.filter(n > 0).select("path", (F.col("n0") + F.col("n1")).alias("base"), start.alias("start"), "ends")
    rows = ends.select("path", "base", "start", "ends", F.posexplode("ends").alias("i", "end"))
    first = F.when(F.col("i") == 0, F.col("start")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return rows.select("path", (F.col("base") + F.col("i")).alias("document"), first.alias("first_token"), (F.col("end") - first).alias("n_tokens"))
