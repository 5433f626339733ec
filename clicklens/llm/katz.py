"""Scoring of texts with a Katz back-off model of any order that is learnt from the same corpus.

The corpus is stored once as blocks of coded tokens.  For each level of the
model a block asks for its distinct n-grams; the requests are dealt by
fingerprint to parts of bounded size, which hold the model's tables and
answer.  An n-gram is asked for once a block, so a frequent one is no heavier
than a rare one.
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
from clicklens.session import run_dir

BLOCK_TOKENS = 400_000  # a task holds several blocks with their answers at once
PART_REQUESTS = 1_500_000
CUTOFF = 5  # n-grams seen more often keep their count undiscounted
END = np.uint64(1)  # fingerprint of the end of a text, which is also what precedes its first word
REQUEST = "block string, part int, keys binary, high binary, first binary, second binary"


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing discount of counts 0 to ``CUTOFF``; ``seen[r]`` n-grams occur r times.

    Where Katz's formula leaves the range from 0 to 1, as it can on small or
    much repeated corpora, the count is lowered by a fixed part of one instead.
    """
    out = np.ones(CUTOFF + 1)
    most = (CUTOFF + 1) * seen[CUTOFF + 1] / max(seen[1], 1)
    part = seen[1] / (seen[1] + 2 * max(seen[2], 1))  # below one, so that no seen n-gram loses all of its count
    for r in range(1, CUTOFF + 1):
        turing = (r + 1) * seen[r + 1] / (r * max(seen[r], 1))
        d = (turing - most) / (1 - most) if most < 1 else 0.0
        out[r] = d if 0 < d < 1 else 1 - part / r
    return out


def count_type(tokens: int) -> type:
    """The narrowest type that holds how often anything occurs among so many tokens."""
    return np.uint32 if tokens < 1 << 32 else np.int64


def _discounted(count: np.ndarray, d: np.ndarray) -> np.ndarray:
    return np.where(count > CUTOFF, 1.0, d[np.minimum(count, CUTOFF)])


class Unigrams:
    """Word probabilities; all unseen words share one token that gets the discounted mass."""

    def __init__(self, stats: np.ndarray, kind: type = np.int64):
        self.kind = kind  # of the counts that blocks are answered with
        self.total, self.types, seen = int(stats[0]), int(stats[1]), stats[1:].copy()
        self.d = discounts(seen)
        r = np.arange(1, CUTOFF + 1)
        free = float((seen[1 : CUTOFF + 1] * r * (1 - self.d[1:])).sum())
        self.size = self.total if free > 0 else self.total + 1
        self.unseen = (free or 1.0) / max(self.size, 1)

    def p(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, _discounted(count, self.d) * count / max(self.size, 1), self.unseen)

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.1) / (self.total + 0.1 * (self.types + 1)))


def coded_blocks(docs: DataFrame) -> DataFrame:
    """Tokens of all texts as codes into each block's sorted list of words.

    ``docs`` holds ``doc_id``, ``text`` and ``held_out``.  The table is bucketed
    by block, so later joins move the answers and not the corpus.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens: list[np.ndarray] = []
        rows: list[pa.RecordBatch] = []
        sizes: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
            ids, held = (pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table.column(c).combine_chunks()) for c in ("doc_id", "held_out"))
            binaries = [pa.array([x.tobytes()], pa.binary()) for x in (np.concatenate(sizes), words, codes.astype(np.uint32))]
            out = pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([len(codes)]), ids, held, *binaries], ["block", "n_tokens", "ids", "held", "sizes", "words", "codes"])
            tokens.clear(), rows.clear(), sizes.clear()
            return out

        for batch in batches:
            for p in W.pieces(batch.column(2), W.SPACED_FOLDED):
                tokens.append(np.insert(p.hashes, p.first[1:], END))
                sizes.append((np.diff(p.first) + 1).astype(np.uint32))
                rows.append(batch.select([0, 1]).slice(p.first_row, p.last_row - p.first_row))
                if sum(map(len, tokens)) >= BLOCK_TOKENS:
                    yield block()
        if tokens:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", "held_out", "text").mapInArrow(code, f"block string, n_tokens long, ids array<{kind}>, held array<boolean>, sizes binary, words binary, codes binary")
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "token-blocks")
    name = f"token_blocks_{uuid.uuid4().hex}"
    out.write.option("compression", "zstd").bucketBy(max(8, int(spark.conf.get("spark.sql.shuffle.partitions"))), "block").option("path", path).saveAsTable(name)
    return spark.table(name)


class _Block:
    """One block's tokens as codes into its words, and its distinct n-grams."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.sizes, self.words, self.codes = (np.frombuffer(row[c].as_buffer(), t) for c, t in (("sizes", np.uint32), ("words", np.uint64), ("codes", np.uint32)))
        self.first = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.train = np.repeat(~np.array(row["held"].as_py(), bool), self.sizes)

    def before(self, values: np.ndarray, start: int | np.uint64) -> np.ndarray:
        """What ``values`` holds for the token before each token; ``start`` for the first of a text."""
        out = np.roll(values, 1)
        out[self.first] = start
        return out

    def ngrams(self, n: int, histories: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Sorted fingerprints of the distinct n-grams, and the place among them of the one that ends at each token.

        With ``histories`` it is the one that ends before each token.  Ends of texts precede a text's first word.
        """
        if n == 1:
            return self.words, self.before(self.codes, np.searchsorted(self.words, END)) if histories else self.codes
        join = lambda before, words: W.mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
        words, start = self.words[self.codes], np.array([END])
        grams = words
        for _ in range(n - 1):
            grams, start = join(self.before(grams, start[0]), words), join(start, np.array([END]))
        return np.unique(self.before(grams, start[0]) if histories else grams, return_inverse=True)


def _requests(block: pa.Scalar, keys: np.ndarray, bits: int, wide: bool, first: np.ndarray, second: np.ndarray | None = None) -> pa.RecordBatch:
    """Sorted keys with their numbers, cut into ``2**bits`` parts; 40 bits below the part's number tell pairs apart."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cut = np.searchsorted(part, np.arange((1 << bits) + 1))
    high = np.zeros(0, np.uint8)
    if not wide:
        keys = (keys << np.uint64(bits)) >> np.uint64(24)
        keys, high = keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.uint8)
    none = np.zeros(len(cut), np.int64)
    columns = [W.packed(cut, keys), W.packed(cut if len(high) else none, high), W.packed(cut, first), W.packed(none if second is None else cut, first if second is None else second)]
    return pa.RecordBatch.from_arrays([pa.array([block.as_py()] * (1 << bits)), pa.array(np.arange(1 << bits), pa.int32()), *columns], [c.split()[0] for c in REQUEST.split(", ")])


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """Place of every request among a part's distinct keys, the requests' borders, and the number of keys."""
    keys = []
    for low, high in zip(table.column("keys"), table.column("high")):
        low, high = low.as_buffer(), np.frombuffer(high.as_buffer(), np.uint8)
        keys.append(np.frombuffer(low, np.uint32).astype(np.uint64) | high.astype(np.uint64) << np.uint64(32) if len(high) else np.frombuffer(low, np.uint64))
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return place, np.cumsum([0, *map(len, keys)]), len(distinct)


def _numbers(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(column)])


def _by_block(answers: DataFrame, name: str) -> DataFrame:
    return answers.filter("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "value"))).alias(name))


def _answer(row: dict[str, pa.Scalar], name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in row[name].values.field("value")])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {c: batch.column(c)[i] for c in batch.schema.names}


def _counted(blocks: DataFrame, bits: int, n: int, kind: type) -> tuple[DataFrame, np.ndarray]:
    """Training counts of every block's distinct n-grams, as numbers of type ``kind``; total, types and counts of counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            b = _Block(row)
            keys, place = b.ngrams(n)
            yield _requests(row["block"], keys, bits, n == 1, np.bincount(place[b.train], minlength=len(keys)).astype(np.uint32))

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        place, cut, size = _merged(table)
        total = np.bincount(place, weights=_numbers(table, "first", np.uint32), minlength=size).astype(np.int64)
        seen = np.bincount(np.minimum(total[total > 0], CUTOFF + 2), minlength=CUTOFF + 3)[1 : CUTOFF + 2]
        stats = [int(total.sum()), int((total > 0).sum()), *seen.tolist()]
        total = total.astype(kind)
        return pa.table({"block": pa.chunked_array([table.column("block").combine_chunks(), pa.array([None], pa.string())]) , "part": pa.array([key[0].as_py()] * (len(cut)), pa.int32()), "value": pa.array([*(total[place[a:b]].tobytes() for a, b in zip(cut, cut[1:])), b""], pa.binary()), "stats": pa.array([[]] * (len(cut) - 1) + [stats], pa.list_(pa.int64()))})

    answers = blocks.select("block", "held", "sizes", "words", "codes").mapInArrow(ask, REQUEST).groupBy("part").applyInArrow(count, "block string, part int, value binary, stats array<long>")
    answers = stored(answers, "ngram-counts")
    sums = answers.filter("block is null").agg(*(F.coalesce(F.sum(F.get("stats", F.lit(i))), F.lit(0)) for i in range(CUTOFF + 3))).first()
    return answers, np.array(sums, np.int64)


def _probabilities(row: dict[str, pa.Scalar], b: _Block, order: int, unigrams: Unigrams, d: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every token after the ``order - 1`` before it, and how often the ``order`` before it were seen."""
    seen = _answer(row, "seen_1", unigrams.kind)
    texts = seen[np.searchsorted(b.words, END)]
    p, count = unigrams.p(seen)[b.codes], seen[b.codes]
    for n in range(2, order + 1):
        history = b.before(count, texts)
        count = _answer(row, f"seen_{n}", unigrams.kind)[b.ngrams(n)[1]]
        weight = _answer(row, f"weights_{n}", np.float64)[b.ngrams(n - 1, histories=True)[1]]
        known = _discounted(count, d[n]) * count / np.maximum(history + (weight < 0), 1)
        p = np.where(count > 0, known, np.abs(weight) * p)
    return p, b.before(count, texts)


def _backoff(known: DataFrame, bits: int, n: int, unigrams: Unigrams, d: list[np.ndarray]) -> DataFrame:
    """Back-off weight from n-grams for every block's histories of ``n - 1`` tokens.

    A history's seen followers are summed over its occurrences, each divided by
    its n-gram's count, so every follower counts exactly once wherever it stands.
    The weight makes the probabilities after each history add up to 1.  It is
    negative where no count was discounted; the history's total is then raised
    by one to free some mass.
    """
    least = unigrams.unseen if n == 2 else 1e-12  # of the mass that is open to unseen followers, against rounding

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            b = _Block(row)
            p, history = _probabilities(row, b, n - 1, unigrams, d)
            count = _answer(row, f"seen_{n}", unigrams.kind)[b.ngrams(n)[1]][b.train]
            keys, place = b.ngrams(n - 1, histories=True)
            kept = np.bincount(place[b.train], weights=1 - _discounted(count, d[n]), minlength=len(keys))
            lower = np.bincount(place[b.train], weights=p[b.train] / count, minlength=len(keys))
            total = np.zeros(len(keys), np.int64)
            total[place] = history
            yield _requests(row["block"], keys, bits, n == 2, np.stack([kept, lower], 1).view("V16")[:, 0], total)

    def weigh(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        place, cut, size = _merged(table)
        sums = _numbers(table, "first", np.float64).reshape(-1, 2)
        free, lower = (np.bincount(place, weights=sums[:, k], minlength=size) for k in (0, 1))
        total = np.zeros(size)
        total[place] = _numbers(table, "second", np.int64)
        open_ = np.maximum(1 - lower, least)
        alpha = np.where(total == 0, 1.0, np.where(free > 1e-9 * total, free / np.maximum(total, 1) / open_, -1 / (total + 1) / open_))
        return pa.table({"block": table.column("block"), "part": pa.array([key[0].as_py()] * len(table), pa.int32()), "value": pa.array([alpha[place[a:b]].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())})

    return stored(known.mapInArrow(ask, REQUEST).groupBy("part").applyInArrow(weigh, "block string, part int, value binary"), "backoff-weights")


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """log10 probability of every whole text, learnt from the rows where ``held_out`` is false.

    Tokens are the words between ASCII white space, A-Z read as a-z, and one
    end of text.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (words alone,
    0.1 added to each count) and ``score``.  The model sees ``order - 1`` tokens
    back; each further order takes about as much disk again.

    Odd input: a NULL or empty text is just its end.  A NULL in ``held_out``
    reads as false.  Rows that repeat are learnt and scored one by one.  An
    empty table gives an empty result; other columns are ignored.
    """
    blocks = coded_blocks(docs.withColumn("held_out", F.coalesce("held_out", F.lit(False))))
    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = int(tokens // PART_REQUESTS).bit_length()
    kind = count_type(tokens)
    seen, stats = _counted(blocks, bits, 1, kind)
    unigrams, d = Unigrams(stats, kind), [np.ones(0), np.ones(0)]
    known = blocks.select("block", "held", "sizes", "words", "codes", "ids").join(_by_block(seen, "seen_1"), "block")
    for n in range(2, order + 1):
        seen, stats = _counted(blocks, bits, n, kind)
        d.append(discounts(stats[1:]))
        known = known.join(_by_block(seen, f"seen_{n}"), "block")
        known = known.join(_by_block(_backoff(known.drop("ids"), bits, n, unigrams, d), f"weights_{n}"), "block")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            b = _Block(row)
            words = _answer(row, "seen_1", unigrams.kind)
            p = np.log10(_probabilities(row, b, order, unigrams, d)[0])
            sums = [np.add.reduceat(x, b.first) for x in ((words > 0)[b.codes].astype(np.int64), unigrams.base(words)[b.codes], p)]
            n = len(b.first)
            columns = [row["ids"].values, row["held"].values, pa.array(b.sizes.astype(np.int64)), pa.array(sums[0]), pa.array(np.full(n, unigrams.total)), pa.array(sums[1]), pa.array(sums[2])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return known.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
