"""Reading the landed tables of a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of a snapshot table whose writes completed (``v=<n>/_SUCCESS``)."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed snapshot of a table written by ``write_snapshot``, or None."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/v={versions[-1]}")


def write_snapshot(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the next snapshot of a table and return it read back.

    Each merge reads the current snapshot and writes a new one next to it, so a
    failed write never damages the table: readers keep seeing the last
    snapshot whose write committed.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 0
    path = f"{table_dir.rstrip('/')}/v={nxt}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _folder_value(partition_col: str) -> Column:
    return F.regexp_extract("_metadata.file_path", f"/{partition_col}=([^/]+)/", 1)


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current rows of a table written by ``merge_partitions``, or None before its first merge."""
    current = read_current(spark, table_dir)
    if current is None:
        return None
    places = current.collect()
    column, kind = places[0]["partition_col"], places[0]["kind"]
    rows = spark.read.parquet(*(r["path"] for r in places))
    return rows.withColumn(column, _folder_value(column).cast(kind))


def merge_partitions(table_dir: str, updates: DataFrame, partition_col: str, merge, key: str | None = None) -> DataFrame:
    """Merge ``updates`` into a partitioned table, rewriting only the partitions they touch.

    ``updates`` must carry ``partition_col``; ``merge(frame)`` reduces the union
    of the touched partitions' current rows and the updates to the new rows of
    those partitions.  With ``key``, partitions that already hold a key of the
    updates count as touched, so a row that moves to another partition leaves
    its old one.

    Merged partitions go to a new folder.  A small list of current folders,
    written last, publishes them at once; readers follow the newest complete
    list.  A merge that stops earlier changes nothing, and running it again is
    harmless.  The list has one line per partition (days or hash buckets).
    """
    spark = updates.sparkSession
    kind = updates.schema[partition_col].dataType.simpleString()
    current = read_current(spark, table_dir)
    places = {r["value"]: r["path"] for r in current.collect()} if current is not None else {}
    touched = {str(r[0]) for r in updates.select(partition_col).distinct().collect()}
    if not touched:
        return read_merged(spark, table_dir) if places else updates.limit(0)
    if key and places:
        held = spark.read.parquet(*places.values()).select(key, _folder_value(partition_col).alias("value"))
        touched |= {r[0] for r in held.join(updates.select(key).distinct(), key, "left_semi").select("value").distinct().collect()}
    frame = updates
    if old := [places.pop(v) for v in touched & places.keys()]:
        rows = spark.read.parquet(*old).withColumn(partition_col, _folder_value(partition_col).cast(kind))
        frame = rows.unionByName(updates)
    folder = f"{table_dir.rstrip('/')}/data/{uuid.uuid4().hex}"
    merge(frame).hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(folder)
    fs, root = file_system(spark, folder)
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(f"{partition_col}="):
            places[name.split("=", 1)[1]] = status.getPath().toString()
    rows = [(partition_col, kind, v, path) for v, path in sorted(places.items())]
    write_snapshot(spark.createDataFrame(rows, "partition_col string, kind string, value string, path string").coalesce(1), table_dir)
    return read_merged(spark, table_dir)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so later steps start from files that outlive executors."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
