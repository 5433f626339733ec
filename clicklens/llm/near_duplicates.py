"""Classes of documents whose word 5-shingles overlap, by BagMinHash signatures, banding and exact checks.

Texts are nodes, known by their signature, so copies are one node however many
there are.  Nodes that share a band meet in a bucket.  There each is first
compared with one other only: the member whose buckets are fullest, which in a
family of edited copies is the text nearest to the original.  That joins most
of a family.  Nodes that met the same leader and are still in different classes
are then compared with each other, in blocks, so no link between texts of a
bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm import bagminhash as B
from clicklens.llm import words as W
from clicklens.llm.bloom import bloom_filter
from clicklens.llm.storage import stored

BLOCK_SHINGLES = 1_000_000  # texts are compared in blocks of about this many shingles a side (4 MB)
TEXT_SHINGLES = 1_000  # what a text counts in a block besides its own, so a block holds at most about 1,000 texts
SLICE = 4096  # shingles that are held as a dense matrix at a time


def signed_texts(docs: DataFrame, shingle_words: int, bands: int, rows_per_band: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``node`` (digest of the signature) and ``bands``; NULL for texts without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in W.pieces(batch.column(2), W.SPACED):
                n = p.last_row - p.first_row
                signature = B.signatures(*B.shingles(p, shingle_words), n, bands * rows_per_band)
                keys = B.band_keys(signature, bands).view(np.int64)
                empty = np.diff(p.first) == 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * bands + 1, bands), pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(p.first_row, n), batch.column(1).slice(p.first_row, n), pa.array(B.band_keys(signature, 1).view(np.int64)[:, 0], mask=empty), lists], ["doc_id", "text_hash", "node", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(sign, f"doc_id {kind}, text_hash long, node long, bands array<long>")


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs of ``node`` and the ``leader`` of one of its buckets."""
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    full = placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    placed = stored(placed.join(full, "bucket"), "near-buckets")
    density = placed.groupBy("node").agg(F.sum("n").alias("density"))
    leaders = placed.join(density, "node").groupBy("bucket").agg(F.max(F.struct("density", "node")).node.alias("leader"))
    return placed.join(leaders, "bucket").filter("node != leader").select("node", "leader").distinct()


def shingle_bags(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """``node``, ``size`` and ``bag`` (sorted fingerprints, one per shingle and repeat) of all nodes in ``pairs``."""
    needed = pairs.select(F.explode(F.array("node", "leader")).alias("node")).distinct().join(nodes.select("node", "text_hash"), "node")
    needed = stored(needed, "near-needed")
    listed = bloom_filter(needed.select("text_hash"), needed.count())  # the other texts stay where they are

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in W.pieces(batch.column(1), W.SPACED):
                row, h, count = B.shingles(p, shingle_words)
                end = np.cumsum(count)
                nth = np.arange(end[-1] if len(end) else 0) - np.repeat(end - count, count)
                each = (W.mix(np.repeat(h, count) + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
                row = np.repeat(row, count)
                order = np.lexsort((each, row))
                cut = np.searchsorted(row[order], np.arange(p.last_row - p.first_row + 1))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(p.first_row, p.last_row - p.first_row), pa.array(np.diff(cut)), W.packed(cut, each[order])], ["node", "size", "bag"])

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").filter(listed.holds(F.col("text_hash")))
    texts = texts.join(needed, "text_hash").select("node", "text")
    bags = texts.mapInArrow(expand, "node long, size long, bag binary").groupBy("node").agg(F.first(F.struct("size", "bag")).alias("b"))
    return stored(bags.select("node", "b.size", "b.bag"), "near-bags")


def verified(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Those pairs whose shingle multisets overlap by ``least`` or more: sum of minima over sum of maxima."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
                both = 0
                if least * max(len(a), len(b)) <= min(len(a), len(b)):
                    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                    both = int((b[at] == a).sum())
                good.append(both >= least * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["node", "leader"]).filter(pa.array(good, pa.bool_()))

    bags = bags.select("node", "bag")
    with_bags = pairs.join(bags, "node").join(bags.select(F.col("node").alias("leader"), F.col("bag").alias("leader_bag")), "leader")
    return with_bags.select("node", "leader", "bag", "leader_bag").mapInArrow(overlap, "node long, leader long")


def _overlaps(bags: list[np.ndarray], some: np.ndarray) -> np.ndarray:
    """Number of shingles that each of the bags numbered ``some`` shares with every bag."""
    row = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    _, code, count = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    shared = count > 1  # a shingle that stands once only adds to no overlap between two texts
    keep = shared[code]
    row, code = row[keep], (np.cumsum(shared) - 1)[code[keep]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    out = np.zeros((len(some), len(bags)))
    for start in range(0, int(shared.sum()), SLICE):
        a, b = np.searchsorted(code, [start, start + SLICE])
        has = np.zeros((len(bags), min(SLICE, int(code[-1]) + 1 - start)), np.float32)
        has[row[a:b], code[a:b] - start] = 1
        out += has[some] @ has.T
    return out


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest member of the component of each of ``n`` items under the links ``a``-``b``."""
    least = np.arange(n)
    while True:
        old = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == old).all():
            return least


def links_between_classes(pairs: DataFrame, roots: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Links that ``pairs`` lacks: roots of classes with similar texts that met the same leader.

    Texts that share a bucket have met its leader.  Of the texts that met one,
    those outside the largest class are compared with all.  Both sides are dealt
    to blocks of bounded size, and a block returns fewer links than it has texts.
    """
    met = pairs.join(roots, "node", "left").select("node", "leader", F.coalesce("root", "node").alias("root"))
    sizes = met.join(bags.select("node", "size"), "node").groupBy("leader", "root").agg(F.sum(F.col("size") + TEXT_SHINGLES).alias("n"))
    sizes = sizes.groupBy("leader").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).filter("n > main.n")
    blocks = lambda n: F.ceil(n / BLOCK_SHINGLES).cast("int")
    sizes = stored(sizes.select("leader", F.col("main.root").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("rows"), blocks(F.col("n")).alias("columns")), "near-open")
    place = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    block = lambda i, j, left: F.struct(i.alias("i"), j.alias("j"), F.lit(left).alias("left"))
    each = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    right = F.transform(each("rows"), lambda i: block(i, place("columns"), False))
    left = F.transform(each("columns"), lambda j: block(place("rows"), j, True))
    dealt = met.join(sizes, "leader").select("leader", "node", "root", F.explode(F.when(F.col("root") == F.col("main"), right).otherwise(F.concat(right, left))).alias("at"))

    def link(table: pa.Table) -> pa.Table:
        node, left = table.column("node").to_numpy(), table.column("left").to_numpy()
        some, (node, at) = np.unique(node[left]), np.unique(node, return_index=True)
        some = np.searchsorted(node, some)
        bags = [np.frombuffer(b.as_buffer(), np.uint32) for b in table.column("bag").take(pa.array(at))]
        size = np.array([len(b) for b in bags])
        roots, root = np.unique(table.column("root").to_numpy()[at], return_inverse=True)
        both = _overlaps(bags, some)
        a, b = np.nonzero((both >= least * (size[some, None] + size - both)) & (root[some, None] != root))
        joined = _joined(root[some[a]], root[b], len(roots))
        new = np.flatnonzero(joined != np.arange(len(roots)))
        return pa.table({"node": roots[new], "leader": roots[joined[new]]})

    rows = dealt.select("leader", "node", "root", "at.*").join(bags.select("node", "bag"), "node")
    return rows.groupBy("leader", "i", "j").applyInArrow(link, "node long, leader long")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes with an edge.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller ones.  Edges never
    multiply, and all steps are joins and minima over edges.
    """
    edges = stored(edges.select(F.greatest("node", "leader").alias("u"), F.least("node", "leader").alias("v")).distinct(), "near-edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        edges = stored(small.distinct(), "near-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        state = now


def near_duplicate_classes(docs: DataFrame, least: float = 0.8, shingle_words: int = 5, bands: int = 25, rows_per_band: int = 5) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``class_id``, the smallest id of the document's class, one row per document.

    ``class_text`` is the hash of the text that stands for the class: that of
    the document with the smallest id.

    A pair with similarity 0.8 shares a band with probability above 0.9999.
    Texts whose whole signatures agree are one node without a further check:
    at a similarity of 0.8 that happens once in 10**12 pairs.

    Odd input: documents without words (NULL or empty texts) are classes of
    their own.  A text shorter than a shingle is one shingle.  A NULL id comes
    after all others.  Rows that repeat get equal rows back.  An empty table
    gives an empty result; other columns are ignored.
    """
    signed = stored(signed_texts(docs, shingle_words, bands, rows_per_band), "near-signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"), F.first("bands").alias("bands"))
    nodes = nodes.select("node", "first", "first.text_hash", "bands")
    nodes = stored(nodes, "near-nodes")
    pairs = stored(candidate_pairs(nodes), "near-pairs")
    bags = shingle_bags(pairs, nodes, docs, shingle_words)
    roots = connected(verified(pairs, bags, least))
    more = links_between_classes(pairs, roots, bags, least)
    roots = connected(roots.select("node", F.col("root").alias("leader")).union(more))
    placed = nodes.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    classes = placed.join(placed.groupBy("root").agg(F.min("first").alias("c")), "root").select("node", F.col("c.doc_id").alias("class_id"), F.col("c.text_hash").alias("class_text"))
    alone = F.col("node").isNull()
    return signed.join(classes, "node", "left").select(
        "doc_id",
        "text_hash",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.col("text_hash")).otherwise(F.col("class_text")).alias("class_text"),
    )


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; all columns stay as they are.

    Different texts that share an id, or have none, are documents of their own.
    Rows that repeat both id and text are one document, and one of them stays.
    """
    classes = stored(near_duplicate_classes(docs, least), "near-classes")
    gone = classes.filter("not (doc_id <=> class_id and text_hash = class_text)").select("doc_id", "text_hash").distinct()
    gone = stored(gone, "near-gone")
    maybe = bloom_filter(gone.select("text_hash"), gone.count())  # only texts that may go take part in the join
    listed = F.coalesce(maybe.holds(F.xxhash64("text")), F.lit(False))
    same = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.xxhash64("d.text") == F.col("g.text_hash"))
    kept = docs.filter(~listed).unionAll(docs.filter(listed).alias("d").join(gone.alias("g"), same, "left_anti"))
    repeated = classes.groupBy("doc_id", "text_hash").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
