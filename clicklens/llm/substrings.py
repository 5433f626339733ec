"""Removal of word passages that repeat across documents, found in groups of suffixes with a common prefix.

Every word position starts a suffix.  Suffixes are dealt to memory-sized
groups by a prefix of variable length: prefixes of one word first, longer ones
where too many suffixes share the short one.  Of each suffix only its first
``min_words`` words count, so a group needs no tree: it sorts the fingerprints
of these windows, and equal neighbours from more than one document are a
repeated passage.  Longer passages are runs of such windows; they are not
returned as maximal repeats.  Fingerprints have 56 bits, so a suffix costs
about nine bytes instead of its text, and they meet only within a group of
bounded size, so a chance agreement stays as unlikely (once in 10**10
suffixes) however large the corpus is.

The table that assigns prefixes to groups goes to every task.  It has at most
``MOST_BINS`` entries per prefix length (1.5 MB in all), however large the
corpus is.  Where even the prefixes of four words fill it with more suffixes
than a group may hold, the whole window decides on the group by arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm import words as W

PREFIX_WORDS = (1, 2, 4)  # tried in this order; the last resort is the whole passage
MOST_BINS = 1 << 16
LABEL_BYTES = 7
NO_ID = np.iinfo(np.int64).max  # a NULL id comes after all others


def _suffixes(piece: W.Piece, min_words: int, bins: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Starts and labels of all suffixes of full depth, and their bin at each length of ``PREFIX_WORDS``."""
    starts, label = piece.windows(min_words)
    out = []
    for length in PREFIX_WORDS:
        at, prefix = (None, W.mix(piece.hashes)) if length == 1 else piece.windows(length)
        prefix = prefix[starts] if at is None else prefix[np.searchsorted(at, starts)]
        out.append((prefix % np.uint64(bins)).astype(np.int64))
    return starts, label, out


def prefix_groups(rows: DataFrame, min_words: int, group_suffixes: int) -> tuple[np.ndarray, int]:
    """Group of every prefix bin, by prefix length; -1 where a longer prefix is needed.

    Suffixes are counted by hashed prefix at every length.  The second result
    is the number of further groups for those whose prefixes are all too frequent.
    """
    text_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bins = min(MOST_BINS, 1 << max(8, int(text_bytes // group_suffixes).bit_length() + 2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(PREFIX_WORDS), bins), np.int64)
        for batch in batches:
            for piece in W.pieces(batch.column(0), W.SPACED):
                for level, b in enumerate(_suffixes(piece, min_words, bins)[2]):
                    total[level] += np.bincount(b, minlength=bins)
        used = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["bin", "n"])

    counted = rows.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(PREFIX_WORDS) * bins, np.int64)
    total[counted["bin"]] = counted["n"]
    total = total.reshape(-1, bins)
    groups = np.where(total > group_suffixes, -1, np.cumsum(total).reshape(total.shape) // group_suffixes)
    left = min(int(n[n > group_suffixes].sum()) for n in total)
    return groups, 1 + left // group_suffixes


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13, group_suffixes: int = 3_000_000) -> DataFrame:
    """Starts of passages of ``min_words`` words that a document with a smaller id has too.

    Returns ``id``, ``version`` (a hash of the text, which tells rows with the
    same id apart) and ``starts``, a list of binaries of 32-bit word positions.
    Copies of a passage within one piece of text are settled there, so a
    passage that a third of all documents share reaches its group once a piece.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    groups, n_last = prefix_groups(rows, min_words, group_suffixes)
    bins, first_last = groups.shape[1], int(groups.max()) + 1
    n_groups = first_last + n_last
    binaries = ["ids", "rows", "suffixes", "labels", "starts"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32  # the same again if the task is repeated
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            versions = batch.column(1).to_numpy()
            for piece in W.pieces(batch.column(2), W.SPACED):
                starts, label, prefixes = _suffixes(piece, min_words, bins)
                if not len(starts):
                    continue
                number += 1
                group = np.full(len(starts), -1)
                for level, b in enumerate(prefixes):
                    group = np.where(group < 0, groups[level][b], group)
                group = np.where(group < 0, first_last + (label >> np.uint64(20)).astype(np.int64) % n_last, group)
                row = piece.row[starts]
                local = (starts - piece.first[row]).astype(np.uint32)
                own = ids[piece.first_row : piece.last_row]
                order = np.lexsort((own[row], label))
                same = np.zeros(len(order), bool)
                same[1:] = label[order][1:] == label[order][:-1]
                head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
                later = own[row[order]] > own[row[order[head]]]
                known = np.sort(order[later])  # a smaller id of this piece has the passage
                open_ = np.sort(order[~later])
                # one row for the piece itself: its documents and what is settled; it passes the groups unchanged
                about = (own, row[known].astype(np.uint32), versions[piece.first_row : piece.last_row], label[:0], local[known])
                yield pa.RecordBatch.from_arrays([pa.array([n_groups + number % 4096]), pa.array([number]), *(pa.array([x.tobytes()], pa.binary()) for x in about)], ["part", "piece", *binaries])
                order = open_[np.argsort(group[open_], kind="stable")]
                cut = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
                new_doc = np.ones(len(order), bool)
                new_doc[1:] = (row[order][1:] != row[order][:-1]) | (group[order][1:] != group[order][:-1])
                at = np.flatnonzero(new_doc)
                docs_cut = np.searchsorted(at, cut)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(group[order][cut[:-1]]),
                        pa.array(np.full(len(cut) - 1, number)),
                        W.packed(docs_cut, own[row[order[at]]]),
                        W.packed(docs_cut, row[order[at]].astype(np.uint32)),
                        W.packed(docs_cut, np.diff(at, append=len(order)).astype(np.uint32)),
                        W.packed(cut, label[order].view(np.uint8).reshape(-1, 8)[:, :LABEL_BYTES].copy().view(f"V{LABEL_BYTES}")[:, 0]),
                        W.packed(cut, local[order] if local.max() > 0xFFFF else local[order].astype(np.uint16)),
                    ],
                    ["part", "piece", *binaries],
                )

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Deep nodes of one group: the smallest id below each, and the suffixes of larger ids."""
        if key[0].as_py() >= n_groups:
            return table.select(["piece", "ids", "suffixes", "rows", "starts"]).rename_columns(["piece", "ids", "versions", "rows", "starts"])
        read = lambda c, t: [np.frombuffer(x.as_buffer(), t) for x in table.column(c)]
        size = [len(x.as_buffer()) // LABEL_BYTES for x in table.column("labels")]
        border = np.cumsum([0, *size])
        wide = np.zeros((border[-1], 8), np.uint8)
        wide[:, :LABEL_BYTES] = np.concatenate(read("labels", np.uint8)).reshape(-1, LABEL_BYTES)
        label = wide.view(np.uint64)[:, 0]
        starts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16 if len(x.as_buffer()) == 2 * y else np.uint32).astype(np.uint32) for x, y in zip(table.column("starts"), size)])
        n = np.concatenate(read("suffixes", np.uint32))
        ids, row = (np.repeat(np.concatenate(read(c, t)), n) for c, t in (("ids", np.int64), ("rows", np.uint32)))
        order = np.argsort(label)
        label = label[order]
        first = np.flatnonzero(np.concatenate([[True], label[1:] != label[:-1]]))
        own = ids[order]
        hit = np.sort(order[own > np.repeat(np.minimum.reduceat(own, first), np.diff(first, append=len(own)))])
        cut = np.searchsorted(hit, border)
        none = pa.nulls(len(table), pa.binary())
        return pa.table({"piece": table.column("piece"), "ids": none, "versions": none, "rows": W.packed(cut, row[hit]), "starts": W.packed(cut, starts[hit])})

    def gather(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """What all groups found in one piece, by document."""
        about = table.filter(table.column("ids").is_valid())
        ids, versions = (np.frombuffer(about.column(c)[0].as_buffer(), t) for c, t in (("ids", np.int64), ("versions", np.int32)))
        row, starts = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column(c)]) for c in ("rows", "starts"))
        order = np.argsort(row, kind="stable")
        at, first = np.unique(row[order], return_index=True)
        return pa.table({"id": pa.array(ids[at]), "version": pa.array(versions[at]), "starts": W.packed(np.append(first, len(row)), starts[order])})

    dealt = rows.mapInArrow(deal, "part long, piece long, " + ", ".join(f"{c} binary" for c in binaries))
    built = dealt.groupBy("part").applyInArrow(build, "piece long, ids binary, versions binary, rows binary, starts binary")
    found = built.groupBy("piece").applyInArrow(gather, "id long, version int, starts binary")
    return found.groupBy("id", "version").agg(F.collect_list("starts").alias("starts"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13, group_suffixes: int = 3_000_000) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words
    joined by one space) and ``kept_sha256``.  Passages are judged on the input,
    so what one document loses does not change the verdict on another.

    Odd input: a NULL or empty text has no words and keeps the empty text.
    A NULL id counts as larger than all others.  Rows that repeat an id do not
    remove words from each other.  An empty table gives an empty result; other
    columns are ignored, whatever their names.
    """
    found = repeated_passages(docs, id_col, text_col, min_words, group_suffixes)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.hash(text_col).alias("version"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                tokens = (text.as_py() or b"").split()
                kept = tokens
                if runs.is_valid:
                    starts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in runs.values])
                    edge = np.zeros(len(tokens) + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + min_words, -1)
                    kept = [tokens[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
                joined = b" ".join(kept)
                out.append((len(tokens), len(tokens) - len(kept), joined, hashlib.sha256(joined).hexdigest()))
            n, gone, joined, digest = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(joined, pa.binary()).cast(pa.string()), pa.array(digest, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.join(found, ["id", "version"], "left").select("doc_id", "text", "starts").mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string, kept_sha256 string")
