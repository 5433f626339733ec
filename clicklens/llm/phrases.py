"""A distributed positional inverted index of a corpus, and exact phrase and proximity search in it.

The index is partitioned by document: each segment holds the postings of some
texts, as sorted term fingerprints with their word positions.  A search sends
the phrases to the segments, so no posting is shuffled, and a common term
costs each segment only its own share.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm import words as W
from clicklens.llm.storage import stored

BLOCK_WORDS = 2_000_000  # phrases are searched in blocks of at most about this many words (16 MB)
INDEX = "segment string, ids binary, no_id binary, first binary, terms binary, lists binary, positions binary"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of every word of every text, stored in the shared folder.

    One row is a segment: the documents' ids and first words, the distinct
    terms in order, where each term's list starts, and all positions.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            no_id = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy()
            for p in W.pieces(batch.column(1), W.ALNUM_FOLDED):
                order = np.argsort(p.hashes, kind="stable")
                terms = p.hashes[order]
                lists = np.flatnonzero(np.concatenate([np.ones(min(1, len(terms)), bool), terms[1:] != terms[:-1]]))
                rows = slice(p.first_row, p.last_row)
                parts = (ids[rows], no_id[rows], p.first.astype(np.uint32), terms[lists], lists.astype(np.uint32), order.astype(np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], [c.split()[0] for c in INDEX.split(", ")])

    return stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(index, INDEX), "phrase-index")


class _Segment:
    """Postings of one segment, with membership tests for many (term, position) pairs at once."""

    def __init__(self, row: dict[str, pa.Scalar]):
        kinds = {"ids": np.int64, "no_id": bool, "first": np.uint32, "terms": np.uint64, "lists": np.uint32, "positions": np.uint32}
        self.ids, self.no_id, self.first, self.terms, self.lists, self.positions = (np.frombuffer(row[c].as_buffer(), t) for c, t in kinds.items())
        self.first = self.first.astype(np.int64)
        self.size = len(self.positions)
        self.lengths = np.diff(self.lists.astype(np.int64), append=self.size)
        self.keys = np.repeat(np.arange(len(self.terms)), self.lengths) * (self.size + 1) + self.positions

    def search(self, phrases: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of all matches of phrases of equal length.

        The lists of a phrase are intersected from its rarest term on: the
        offset-adjusted positions of that term are kept while every other term
        occurs at its place, or within ``near`` words of the rarest term.
        """
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not self.size or not len(phrases):
            return none
        term = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        phrase = np.flatnonzero((self.terms[term] == phrases).all(axis=1))
        if not len(phrase):
            return none
        term = term[phrase]
        ranks = np.argsort(self.lengths[term], axis=1, kind="stable")
        rarest = np.take_along_axis(term, ranks[:, :1], 1)[:, 0]
        n = self.lengths[rarest]
        each = np.repeat(np.arange(len(phrase)), n)
        at = self.positions[np.repeat(self.lists[rarest].astype(np.int64) - np.cumsum(n) + n, n) + np.arange(n.sum())].astype(np.int64)
        doc = np.searchsorted(self.first, at, "right") - 1
        for k in range(1, phrases.shape[1]):
            place = ranks[each, k]
            wanted = at + place - ranks[each, 0]
            low = np.maximum(at - near if near else wanted, self.first[doc])
            high = np.minimum(at + near if near else wanted, self.first[doc + 1] - 1)
            base = term[each, place] * (self.size + 1)
            found = np.minimum(np.searchsorted(self.keys, base + low), self.size - 1)
            good = (low <= high) & (self.keys[found] >= base + low) & (self.keys[found] <= base + high)
            each, at, doc = each[good], at[good], doc[good]
        return phrase[each], at if near else at - ranks[each, 0]


def _phrase_blocks(phrases: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """The phrases' words, in blocks whose size the driver has checked."""
    rows = phrases.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (2 * BLOCK_WORDS)
    for b in range(blocks):
        table = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).toArrow() if blocks > 1 else rows.toArrow()
        out: dict[int, list] = {}
        for p in W.pieces(table.column("text"), W.ALNUM_FOLDED):
            for i in range(p.last_row - p.first_row):
                h = p.hashes[p.first[i] : p.first[i + 1]]
                if len(h):
                    width = min(window, len(h))
                    runs = np.lib.stride_tricks.sliding_window_view(h, width)
                    out.setdefault(width, []).append((table.column("id")[p.first_row + i].as_py(), runs))
        yield [(np.concatenate([r for _, r in same]), np.repeat(np.arange(len(same)), [len(r) for _, r in same]), [i for i, _ in same]) for same in out.values()]


def find_phrases(index: DataFrame, phrases: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10, near: int = 0) -> DataFrame:
    """Occurrences in the indexed texts of any ``window`` consecutive words of a phrase.

    A phrase of fewer words is searched as a whole.  With ``near`` above 0 the
    words may stand in any order within that many words of the rarest of them.
    Returns ``segment``, ``doc`` (place in the segment), ``doc_id``, ``item_id``
    and the ``first`` and ``last`` word of each run of overlapping matches.
    """
    result = None
    for block in _phrase_blocks(phrases, id_col, text_col, window):
        if result is not None:  # its matches are written, so that no more than two blocks are held at a time
            result = stored(result, "phrase-matches")

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = {c: batch.column(c)[i] for c in batch.schema.names}
                    segment = _Segment(row)
                    for runs, owner, names in block:
                        run, at = segment.search(runs, near)
                        item = owner[run]
                        order = np.lexsort((at, item))
                        item, at = item[order], at[order]
                        doc = np.searchsorted(segment.first, at, "right") - 1
                        reach = 1 if near else runs.shape[1]
                        new = np.ones(len(at), bool)
                        new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + reach)
                        head = np.flatnonzero(new)
                        tail = np.concatenate([head[1:], [len(at)]])[: len(head)] - 1
                        d = doc[head]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([row["segment"].as_py()] * len(head), pa.string()),
                                pa.array(d, pa.int64()),
                                pa.array(segment.ids[d], pa.int64(), mask=segment.no_id[d]),
                                pa.array([names[x] for x in item[head]], pa.string()),
                                pa.array(at[head] - segment.first[d], pa.int64()),
                                pa.array(at[tail] - segment.first[d] + reach - 1, pa.int64()),
                            ],
                            ["segment", "doc", "doc_id", "item_id", "first", "last"],
                        )

        found = index.mapInArrow(search, "segment string, doc long, doc_id long, item_id string, first long, last long")
        result = found if result is None else result.unionByName(found)
    return result


def indexed_documents(index: DataFrame) -> DataFrame:
    """``segment``, ``doc``, ``doc_id`` and ``n_words`` of every indexed text."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, no_id, first = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (("ids", np.int64), ("no_id", bool), ("first", np.uint32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("segment")[i].as_py()] * len(ids), pa.string()), pa.array(np.arange(len(ids))), pa.array(ids, mask=no_id), pa.array(np.diff(first.astype(np.int64)))],
                    ["segment", "doc", "doc_id", "n_words"],
                )

    return index.select("segment", "ids", "no_id", "first").mapInArrow(unpack, "segment string, doc long, doc_id long, n_words long")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of every document stands in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared passage of
    ``window`` words), ``n_items``, ``item_ids`` (sorted as strings) and
    ``contaminated``.

    Odd input: a NULL or empty text has no words and is clean; such a benchmark
    item matches nothing.  Rows that repeat an id are judged one by one.  An
    empty table gives an empty result; other columns are ignored.
    """
    index = build_index(docs)
    runs = find_phrases(index, benchmark, window=window)
    covered = F.aggregate(
        F.sort_array("runs"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda a, r: F.struct((a.n + F.greatest(F.lit(0), r.last - F.greatest(a.end, r.first - 1))).alias("n"), F.greatest(a.end, r.last).alias("end")),
        lambda a: a.n,
    )
    hits = runs.groupBy("segment", "doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"), F.array_compact(F.sort_array(F.collect_set("item_id"))).alias("items"))
    out = indexed_documents(index).join(hits.select("segment", "doc", covered.alias("n_hit"), "items"), ["segment", "doc"], "left")
    return out.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``; all columns stay as they are.

    Texts are indexed by their hash, so other texts with the same id, or
    without one, stay.  The hashes found are stored: Spark then knows their size
    and moves the texts only where the hashes are too many to broadcast.
    """
    index = build_index(docs.select(F.xxhash64("text").alias("text_hash"), "text"), "text_hash")
    bad = stored(find_phrases(index, benchmark, window=window).select("doc_id").distinct(), "contaminated")
    return docs.alias("d").join(bad.alias("b"), F.xxhash64("d.text") == F.col("b.doc_id"), "left_anti")
