"""Mixing of sources to target weights by weighted fair queueing, in DataFrame operations only.

Every document of a shuffled source gets a virtual finish time: the words its
source has sent up to and including it, divided by the source's weight.  Taking
documents by finish time until the budget is spent gives every source its
share; a source that runs out leaves its rest to the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.storage import stored
from clicklens.llm.totals import running_total

TIME_SLICES = 16384


def _turn(doc_id: str, size: str, seed: int) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64(doc_id, size, F.lit(seed))


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_in_turn(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source``, its ``source_size`` and ``weight``: the given weights in turn, by source name, NULL last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))


def targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target``: how much of the budget falls to each source.

    The budget is ``share`` of all sizes, dealt by weight.  No source gets more
    than ``repeats`` times its size; what it cannot use is dealt again.  The
    level is the largest that the sources still open would reach for any
    number of exhausted ones, which is the exact solution.  One row per source
    is handled here, never a document.
    """
    everything = Window.partitionBy()
    full = Window.orderBy(F.col("source_size") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * repeats
    spent, closed = F.coalesce(F.sum(limit).over(full), F.lit(0)), F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - spent) / (F.sum("weight").over(everything) - closed)
    return sources.withColumn("_level", level).withColumn("level", F.max("_level").over(everything)).withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.col("level"))).drop("_level")


def mix(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 2615) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` holds ``doc_id``, ``source`` and ``size``, and is read several
    times.  Adds ``source_size``, ``target``, ``finish`` (virtual finish time of
    the first pass) and ``times`` (0 to ``repeats``).

    Odd input: a NULL source is a source of its own.  Documents without words
    finish with their predecessor and take nothing.  Rows that repeat are dealt
    one by one.  Reruns agree.  An empty table gives an empty result.
    """
    sources = stored(targets(weights_in_turn(sizes, weights), share, repeats), "mix-sources")
    dealt = running_total(sizes.withColumn("_turn", _turn("doc_id", "size", seed)), ["source"], "_turn", F.col("size"), "_sent")
    dealt = dealt.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    dealt = stored(dealt.withColumn("finish", F.col("_sent") / F.col("weight")), "mix-times")

    passes = dealt.select("size", "_turn", "level", F.posexplode(F.array(*((F.col("_sent") + F.col("source_size") * k) / F.col("weight") for k in range(repeats)))).alias("_pass", "_finish"))
    passes = passes.filter("size > 0").withColumn("_slice", F.least(F.floor(F.col("_finish") / F.col("level") * TIME_SLICES), F.lit(2 * TIME_SLICES)))
    budget = F.lit(float((sizes.agg(F.sum("size")).first()[0] or 0) * share))
    so_far = passes.groupBy("_slice").agg(F.sum("size").alias("size")).withColumn("_total", F.sum("size").over(Window.orderBy("_slice")))
    last = so_far.filter(F.col("_total") > budget).orderBy("_slice").first()
    taken = F.lit(repeats)
    if last:
        inside = Window.orderBy("_finish", "_turn", "_pass").rowsBetween(Window.unboundedPreceding, 0)
        over = passes.filter(F.col("_slice") == last["_slice"]).withColumn("_total", F.sum("size").over(inside) + (last["_total"] - last["size"]))
        end = over.filter(F.col("_total") > budget).orderBy("_finish", "_turn", "_pass").first()
        taken = F.lit(0)
        for k in range(repeats):
            at = F.struct(((F.col("_sent") + F.col("source_size") * k) / F.col("weight")).alias("f"), F.col("_turn").alias("t"), F.lit(k).alias("p"))
            taken = taken + (at < F.struct(F.lit(end["_finish"]).alias("f"), F.lit(end["_turn"]).alias("t"), F.lit(end["_pass"]).alias("p"))).cast("int")
    return dealt.withColumn("times", F.when(F.col("size") > 0, taken).otherwise(0)).select(*sizes.columns, "source_size", "target", "finish", "times")


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words between ASCII white space; 0 for NULL) of every document."""
    return docs.select("doc_id", "source", _words().alias("size"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 2615) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with all their columns.

    A source sends its documents in the order of their turn, so what a pass
    takes from it ends at one turn.  Documents are compared with these ends, one
    row per source, and their texts stay where they are.  Documents that share
    id and size share a turn and are taken alike.
    """
    plan = mix(stored(word_sizes(docs), "mix-sizes"), weights, share, repeats, seed)
    last = [F.max(F.when(F.col("times") > k, _turn("doc_id", "size", seed))).alias(f"_{k}") for k in range(repeats)]
    ends = stored(plan.groupBy("source").agg(*last).select(F.struct("source").alias("_source"), F.array(*(f"_{k}" for k in range(repeats))).alias("_ends")), "mix-ends")
    rows = docs.select(F.struct("*").alias("_row"), F.struct("source").alias("_of"), _words().alias("_size"), "doc_id")
    rows = rows.select("_row", "_of", "_size", F.when(F.col("_size") > 0, _turn("doc_id", "_size", seed)).alias("_turn"))
    taken = rows.join(ends, F.col("_of").eqNullSafe(F.col("_source")))
    return taken.select("_row", F.explode(F.filter("_ends", lambda end: F.col("_turn") <= end))).select("_row.*")
