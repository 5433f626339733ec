"""Signatures of word-shingle multisets whose agreement estimates weighted Jaccard similarity without bias."""

from __future__ import annotations

import numpy as np

from clicklens.llm import words as W

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(piece: W.Piece, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, fingerprint and count of each distinct shingle; a shorter text is one shingle of all its words."""
    n_words = np.diff(piece.first)
    found = [piece.windows(length)]
    for k in range(1, length):
        starts, h = piece.windows(k) if k > 1 else (np.arange(len(piece.hashes)), W.mix(piece.hashes))
        short = n_words[piece.row[starts]] == k
        found.append((starts[short], h[short]))
    starts, h = (np.concatenate(x) for x in zip(*found))
    row = piece.row[starts]
    _, at, count = np.unique(h + row.astype(np.uint64) * _STEP, return_index=True, return_counts=True)
    return row[at], h[at], count


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures, one line of ``size`` numbers per row.

    The weight axis is cut into intervals [0, 1), [1, 2), [2, 4), [4, 8), ...
    Each shingle has an independent Poisson process of points on every
    interval; a point has an arrival time, a signature component and a place on
    the axis, and counts if its place lies below the shingle's count.  A
    component holds the earliest arrival, so two texts agree in it with
    probability sum(min) / sum(max) of their counts.  Points come in order of
    time, so a process ends once it is later than all components of its row.
    """
    out = np.full((rows, size), np.inf)
    top = int(count.max(initial=1) - 1).bit_length()
    starts = [0, *(1 << k for k in range(top))]
    which, level = [], []
    for k, start in enumerate(starts):
        at = np.flatnonzero(count > start)
        which.append(at)
        level.append(np.full(len(at), k))
    which, level = np.concatenate(which), np.concatenate(level)
    start = np.array(starts, np.float64)[level]
    length = np.maximum(start, 1.0)
    state = W.mix(shingle[which] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    row, weight, time = row[which], count[which], np.zeros(len(which))
    flat = out.ravel()
    while len(row):
        state = state + _STEP
        r = W.mix(state)
        time = time - np.log(((r >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / length
        r = W.mix(r ^ _STEP)
        place = start + length * ((r >> np.uint64(32)).astype(np.float64) * 2.0**-32)
        component = ((r & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        valid = place < weight
        np.minimum.at(flat, row[valid] * size + component[valid].astype(np.int64), time[valid])
        going = time < out.max(axis=1)[row]
        row, weight, time, state, start, length = (x[going] for x in (row, weight, time, state, start, length))
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of neighbouring components, per row."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = W.mix(keys * _STEP + parts[:, :, k])
    return keys
