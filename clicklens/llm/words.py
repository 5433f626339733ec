"""Words of whole texts as NumPy arrays: spans and 64-bit fingerprints of words and of word windows.

A batch of texts is cut into pieces of bounded size and each piece is handled
with array operations on its UTF-8 bytes.  Both word rules separate only on
ASCII bytes, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd, so both have an inverse modulo 2**64


@dataclass(frozen=True)
class WordRule:
    """``word``: which bytes belong to words; ``value``: a random 64-bit number per byte."""

    word: np.ndarray
    value: np.ndarray


def _rule(separators: np.ndarray, fold_case: bool) -> WordRule:
    value = np.random.default_rng(2615).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    word = ~separators
    if fold_case:
        upper = np.arange(65, 91)
        value[upper], word[upper] = value[upper + 32], word[upper + 32]
    return WordRule(word, value)


_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_NOT_ALNUM = (_BYTES <= 0x2F) | ((_BYTES >= 0x3A) & (_BYTES <= 0x60)) | ((_BYTES >= 0x7B) & (_BYTES <= 0x7F))
SPACED = _rule(_SPACE, False)  # runs of anything but ASCII white space
SPACED_FOLDED = _rule(_SPACE, True)  # the same, A-Z read as a-z
ALNUM_FOLDED = _rule(_NOT_ALNUM, True)  # runs of digits, letters and non-ASCII characters, A-Z read as a-z


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for b in (base, pow(base, -1, 2**64)):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Fingerprints of ``values[start:end]`` for all ranges, from one running sum."""
    power, inverse = _powers(base, 1 << max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit numbers over all others."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Piece:
    """Words of rows ``first_row`` to ``last_row`` (exclusive) of a batch; ``first[i]`` is row i's first word."""

    first_row: int
    last_row: int
    hashes: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """Row of each word, counted from ``first_row``."""
        return np.repeat(np.arange(self.last_row - self.first_row), np.diff(self.first))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every window of ``length`` words that lies within one row."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts = np.arange(n - length + 1)
        row = self.row
        starts = starts[row[starts] == row[starts + length - 1]]
        return starts, _range_hashes(self.hashes, starts, starts + length, _WORD_BASE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; NULL reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def pieces(column: pa.Array, rule: WordRule) -> Iterator[Piece]:
    """The words of all texts, in pieces of about ``PIECE_BYTES``; a text is never cut."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        last = min(last, rows)
        at = offsets[row : last + 1] - offsets[row]
        part = data[offsets[row] : offsets[last]]
        inside = rule.word[part]
        before, after = np.zeros(len(part), bool), np.zeros(len(part), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        full = at[:-1] < at[1:]
        before[at[:-1][full]] = False
        after[at[1:][full] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Piece(row, last, _range_hashes(rule.value[part], starts, ends, _BYTE_BASE), np.searchsorted(starts, at))
        row = last


def packed(groups: np.ndarray, values: np.ndarray) -> pa.Array:
    """``values``, sorted by group, as one binary per group; ``groups`` are the borders between them."""
    offsets = (groups * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(groups) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
