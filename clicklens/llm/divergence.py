"""How far the sources of each language differ in the words they use.

Copies of a text are counted once and weighted by how often each source has
them.  Only texts that occur more than once are brought together for that; all
others are read where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm import words as W
from clicklens.llm.bloom import bloom_filter
from clicklens.llm.storage import stored

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
PIECE_BYTES = 8 << 20
TILE_SOURCES, TILE_TERMS = 128, 2048  # a task compares two groups of this many sources in about this many terms
SCALE = 1_000_000_000


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``copies`` (how many each source has), one row for all copies of a text in a language."""
    read = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(read("lang"), read("source"), read("text"))
    same = F.xxhash64("lang", "text")
    counts = docs.groupBy(same.alias("h")).agg(F.count("*").alias("n")).filter("n > 1").select("h")
    counts = stored(counts, "copied-texts")
    copied = F.coalesce(bloom_filter(counts, counts.count()).holds(same), F.lit(False))
    once = docs.filter(~copied).select("lang", "text", F.array(F.struct("source", F.lit(1).cast("long").alias("n"))).alias("copies"))
    more = docs.filter(copied).groupBy("lang", "text", "source").agg(F.count("*").alias("n"))
    return once.unionAll(more.groupBy("lang", "text").agg(F.collect_list(F.struct("source", "n")).alias("copies")))


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``count`` and the ``documents`` that hold it, from ``collapsed_texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = W.text_bytes(batch.column(1))
            row = 0
            while row < len(batch):
                last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
                part = batch.slice(row, last - row)
                row = last
                found = pc.split_pattern_regex(pc.ascii_lower(part.column(1).cast(pa.large_string())), SEPARATORS)
                terms = pc.list_flatten(found).dictionary_encode()
                text, code, size = pc.list_parent_indices(found).to_numpy(), terms.indices.to_numpy(), len(terms.dictionary)
                each, times = np.unique(text * size + code, return_counts=True)  # once per text and term
                text, code = np.divmod(each, size) if size else (each, each)
                copies = part.column(2)
                owner, n = pc.list_parent_indices(copies).to_numpy(), copies.flatten().field("n").to_numpy()
                group = pa.table({"lang": part.column(0).take(pa.array(owner)), "source": copies.flatten().field("source")})
                first = np.searchsorted(owner, np.arange(len(part) + 1))
                sources = np.diff(first)[text]  # of each text and term
                entry = np.repeat(first[text] - np.cumsum(sources) + sources, sources) + np.arange(sources.sum())
                counted = group.take(pa.array(entry)).append_column("term", terms.dictionary.take(pa.array(np.repeat(code, sources))).cast(pa.string()))
                counted = counted.append_column("count", pa.array(np.repeat(times, sources) * n[entry])).append_column("documents", pa.array(n[entry]))
                counted = counted.filter(pc.not_equal(counted["term"], ""))
                yield from counted.group_by(["lang", "source", "term"]).aggregate([("count", "sum"), ("documents", "sum")]).rename_columns(["lang", "source", "term", "count", "documents"]).to_batches()

    counts = texts.select("lang", "text", "copies").mapInArrow(count, "lang string, source string, term string, count long, documents long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's ``total`` occurrences of kept ``terms``, in whole billionths, at least 1."""
    wide = lambda c: c.cast("decimal(18,0)")
    return F.lit(1).cast("long") + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(count + 2), wide(total + 2 * terms))


def difference(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_tiles(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: the summed difference of all pairs of sources of a language.

    ``shares`` holds the shares (``p``) of terms that a source uses, ``sources``
    the share ``rest`` of every other kept term.  Sources are dealt to tiles and
    terms to blocks, and each task compares two tiles in one block, so no task
    grows with the number of sources or terms.  It returns what the terms add
    to or take from the sum over sources that use none of them.
    """
    place = Window.partitionBy("lang").orderBy("source")
    sources = sources.withColumn("tile", F.floor((F.row_number().over(place) - 1) / TILE_SOURCES).cast("int"))
    sources = sources.withColumn("tiles", F.max("tile").over(Window.partitionBy("lang"))).withColumn("blocks", F.ceil(F.col("terms") / TILE_TERMS).cast("int"))
    sources = stored(sources, "source-tiles")
    of_source = sources.select("lang", "source", "tile", "tiles", "blocks", "rest")
    rows = shares.select("lang", "source", "term", "p").join(of_source, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    every = of_source.filter("blocks > 0").select("*", F.lit(None).cast("string").alias("term"), F.col("rest").alias("p"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    rows = rows.unionByName(every)
    pair = lambda t: F.struct(F.least("tile", t).alias("i"), F.greatest("tile", t).alias("j"))
    dealt = rows.select("lang", "block", "source", "tile", "term", "p", F.explode(F.transform(F.sequence(F.lit(0), "tiles"), pair)).alias("at")).select("*", "at.*").drop("at")

    def compare(table: pa.Table) -> pa.Table:
        marks = table.filter(pc.is_null(table["term"]))
        used = table.filter(pc.is_valid(table["term"]))
        names, tile, rest = marks["source"].combine_chunks(), marks["tile"].to_numpy(), marks["p"].to_numpy()
        term = used["term"].combine_chunks().dictionary_encode()
        p = np.repeat(rest[:, None], len(term.dictionary), 1)
        p[pc.index_in(used["source"], names).to_numpy(), term.indices.to_numpy()] = used["p"].to_numpy()
        both = lambda a, b: (a - b) ** 2 // (a + b)
        left, right = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        value = np.stack([both(p[k], p[right]).sum(1) - both(rest[k], rest[right]) * p.shape[1] for k in left])
        a, b = np.repeat(left, len(right)), np.tile(right, len(left))
        lang = pa.repeat(table["lang"][0], len(a))
        return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value.ravel()})

    parts = dealt.groupBy("lang", "block", "i", "j").applyInArrow(compare, "lang string, source string, item string, value long")
    parts = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    # two tiles give each pair once, one tile with itself gives it in both orders
    parts = stored(parts, "source-pairs")
    tile = sources.select("lang", "source", "tile")
    one = parts.join(tile, ["lang", "source"]).join(tile.select("lang", F.col("source").alias("item"), F.col("tile").alias("other")), ["lang", "item"])
    turned = one.filter("tile != other").select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    sums = parts.unionByName(turned)
    left, right = sources.select("lang", "source", "terms", "rest"), sources.select("lang", F.col("source").alias("item"), F.col("rest").alias("other"))
    pairs = left.join(right, "lang").filter("source != item").join(sums, ["lang", "source", "item"], "left")
    return pairs.select("lang", "source", "item", (F.coalesce("value", F.lit(0)) + F.when(F.col("terms") > 0, difference(F.col("rest"), F.col("other")) * F.col("terms")).otherwise(0)).alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """How far sources differ from each other, and by which terms each stands out from its language.

    Terms are runs of letters and non-ASCII characters, A-Z read as a-z; each
    language keeps those in at least ``least_documents`` of its documents.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    ``pair`` rows compare a source with every other one of its language over all
    kept terms, ``term`` rows name the ``top`` terms that it uses more than the
    language does.

    Odd input: NULL texts, languages and sources read as empty.  Rows that
    repeat are documents of their own.  A source without kept terms is compared
    like any other; a language without kept terms has differences of 0.  An
    empty table gives an empty result.
    """
    counts = stored(term_counts(collapsed_texts(docs)), "term-counts")
    total = counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("documents").alias("documents"))
    kept = stored(total.filter(F.col("documents") >= least_documents).drop("documents"), "kept-terms")
    counts = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-counts")
    read = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    groups = docs.select(read("lang"), read("source")).distinct()
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    sources = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")))
    sources = stored(sources.withColumn("rest", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)), "source-totals")
    shares = counts.join(sources, ["lang", "source"]).select("lang", "source", "term", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"), share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"))
    shares = stored(shares, "term-shares")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    terms = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    return ranked(compare_tiles(shares, sources), "pair").unionAll(ranked(terms, "term").filter(F.col("rank") <= top))
