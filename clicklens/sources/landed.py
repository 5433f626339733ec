"""Landed impressions: versions, repeats and the current row per impression.

A landed table can hold exact repeats (equal key and landing time) and later
versions of an impression (a late click lands again with a new label).  Both
reductions below are aggregates keyed by the impression id.  They hold whole
rows, so Spark sorts by the id before and after the shuffle; the partial
(map-side) step still collapses each key inside every task first, so a key held
by a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.layout import LOG_LAYOUT, Layout


def _pick(df: DataFrame, layout: Layout, latest: bool) -> DataFrame:
    others = [c for c in df.columns if c != layout.key]
    row = F.struct(*[F.col(c) for c in others])
    pick = F.max_by(row, F.col(layout.version)) if latest else F.min_by(row, F.col(layout.version))
    return df.groupBy(layout.key).agg(pick.alias("_row")).select(layout.key, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_versions(df: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """One row per impression: the one with the greatest landing time, columns unchanged."""
    return _pick(df, layout, latest=True).select(*df.columns)


def first_arrivals(df: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """One row per impression: the one with the smallest landing time."""
    return _pick(df, layout, latest=False).select(*df.columns)


def merge_latest(current: DataFrame, updates: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Merge new landings into a current-impressions table; the latest landing wins.

    Idempotent: merging the same updates again gives the same table.
    """
    return latest_versions(current.unionByName(updates), layout)
