"""Bloom filters built and tested in Spark expressions: rows are tested where they are, without a join."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import stored

BITS = 4  # that a key sets, all in one word
KEYS_PER_WORD = 4  # 16 bits a key: about one other key in 100 passes
MOST_WORDS = 1 << 20  # 8 MB; with more than 4 million keys the filter stays this large and lets more keys pass


def _place(key: Column, words: int, seed: int) -> tuple[Column, Column]:
    """The 64-bit word of a key and the four bits that it sets there."""
    h = key_hash(key, seed)
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")) for i in range(BITS)]
    return F.shiftrightunsigned(h, 6 * BITS).bitwiseAND(words - 1).cast("int"), reduce(Column.bitwiseOR, bits)


class BloomFilter:
    """A stored filter: ``holds`` tests a column of keys, ``words`` is its bit array for tests in Python."""

    def __init__(self, table: DataFrame, size: int, seed: int):
        self.table, self.size, self.seed = table, size, seed

    def holds(self, key: Column) -> Column:
        """True for every key of the filter and for few others, false for NULL."""
        at, bits = _place(key, self.size, self.seed)
        return key.isNotNull() & (F.get(self.table.scalar(), at).bitwiseAND(bits) == bits)

    def words(self) -> np.ndarray:
        return self.table.toArrow().column(0).combine_chunks().flatten().to_numpy()


def key_hash(key: Column, seed: int) -> Column:
    """Hash of a key for the filter with this seed; keys that clash under one seed differ under others."""
    return F.xxhash64(F.lit(seed), key)


def holds_hash(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """``BloomFilter.holds`` for keys given by their ``key_hash``."""
    h = hashes.view(np.uint64)
    at = (h >> np.uint64(6 * BITS)) & np.uint64(len(words) - 1)
    bits = np.zeros(len(h), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return words.view(np.uint64)[at] & bits == bits


def bloom_filter(keys: DataFrame, n_keys: int, seed: int = 0) -> BloomFilter:
    """A filter of the keys in the only column of ``keys``, about ``n_keys`` of them."""
    size = 1 << 10
    while size < MOST_WORDS and size * KEYS_PER_WORD < n_keys:
        size *= 2
    word, bits = _place(F.col(keys.columns[0]), size, seed)
    empty = keys.sparkSession.range(size).select(F.col("id").cast("int"), F.lit(0).cast("long"))
    placed = keys.select(word.alias("word"), bits.alias("bits")).unionAll(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    words = F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda w: w.bits)
    return BloomFilter(stored(placed.agg(words.alias("words")), "bloom"), size, seed)
