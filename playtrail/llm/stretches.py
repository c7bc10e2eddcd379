"""Split text into overlapping segments so that identical word windows share a join key.

A window's *anchor* is its minimum-hash n-gram (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Consecutive windows with the same anchor form a *segment*, or stretch. Every window belongs to
exactly one segment, and identical windows have the same anchor regardless of position. A segment
whose anchor appears in no other document therefore cannot contain a cross-document duplicate.
"""

from __future__ import annotations

import numpy as np
import xxhash

_POSITION_BITS = np.uint64(32)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Hash every n-gram of ``n_words`` words by combining n-grams of doubling length."""
    for step in _doubling_steps(n_words):
        left = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + hashes[step:]
    return hashes


def cut_stretches(text: bytes, window_words: int) -> list[tuple[int, int, int, int]]:
    """Return each segment's anchor, content hash, starting word offset and word count."""
    hashes = hash_words(text.split())
    if len(hashes) < window_words:
        return []
    # Longer anchors produce fewer chance matches; shorter ones produce fewer segments.
    anchor_words = max(2 * window_words // 5, 1)
    ngrams = hash_ngrams(hashes, anchor_words)
    # Pack the position into the low bits so the minimum also gives its index (leftmost on ties).
    minima = ngrams >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(ngrams), dtype=np.uint64
    )
    for step in _doubling_steps(window_words - anchor_words + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    positions, starts, n_windows = np.unique(
        minima.astype(np.uint32), return_index=True, return_counts=True
    )
    anchors = ngrams[positions].view(np.int64)
    lengths = n_windows + window_words - 1
    return [
        (
            anchor,
            xxhash.xxh3_64_intdigest(hashes[start : start + length]) - 2**63,
            start,
            length,
        )
        for anchor, start, length in zip(
            anchors.tolist(), starts.tolist(), lengths.tolist()
        )
    ]


def _doubling_steps(length: int) -> list[int]:
    """Return the offsets that grow a window from 1 to ``length``, at most doubling each step."""
    steps, width = [], 1
    while width < length:
        steps.append(min(width, length - width))
        width += steps[-1]
    return steps
