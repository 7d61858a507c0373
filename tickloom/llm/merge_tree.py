"""The merge step of byte-pair encoding (BPE), using a segment tree over the ranks of adjacent pairs.

Each leaf stores the rank and position of the pair starting there, and each internal node stores the minimum of
its children, so the root is the leftmost lowest-rank pair. A merge updates three leaves, so a word of n symbols
takes O(n log n) time. Words of similar length are processed together as rows of one array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tickloom.kernels import register_pickle_by_value
from tickloom.llm.arrays import concat_ranges, start_offsets

register_pickle_by_value(__name__)

# Sentinel for a position whose symbol was merged into the previous one. It never matches a merge pair.
REMOVED = -1


class MergeTable:
    """Lookup table for a tokenizer's merges, given as (left id, right id, merged id) in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        ranks = {
            (left << 32) + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        pairs = sorted(ranks)
        self._never = len(merges)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array([*(ranks[pair] for pair in pairs), self._never])
        self._merged = np.array([merged_id for _, _, merged_id in merges], np.int64)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within each consecutive word of the given lengths, marking vacated positions `REMOVED`."""
        result = np.empty_like(symbols)
        starts = start_offsets(lengths)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 0]).tolist():
            word_idx = np.flatnonzero(heights == height)
            positions = concat_ranges(starts[word_idx], lengths[word_idx])
            mask = np.arange(2**height) < lengths[word_idx, None]
            rows = np.full(mask.shape, REMOVED)
            rows[mask] = symbols[positions]
            self._merge_rows(rows, height)
            result[positions] = rows[mask]
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) + right
        pair_idx = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[pair_idx] == pairs, self._ranks[pair_idx], self._never
        )

    def _merge_rows(self, rows: np.ndarray, height: int) -> None:
        """Apply merges in place. Each row ends in a sentinel, which is also the predecessor of its first position."""
        num_words, width = rows.shape
        trees = _SegmentTrees(self._rank(rows, np.roll(rows, -1, axis=1)), height)
        next_pos, prev_pos = (
            np.tile(np.roll(np.arange(width), shift), (num_words, 1))
            for shift in (-1, 1)
        )
        word_idx = np.arange(num_words)
        while True:
            ranks, left = trees.least(word_idx)
            mergeable = ranks < self._never
            if not mergeable.any():
                return
            word_idx = word_idx[mergeable]
            left = left[mergeable]
            merged_ids = self._merged[ranks[mergeable]]
            before = prev_pos[word_idx, left]
            right = next_pos[word_idx, left]
            after = next_pos[word_idx, right]
            rows[word_idx, left], rows[word_idx, right] = merged_ids, REMOVED
            next_pos[word_idx, left], prev_pos[word_idx, after] = after, left
            trees.update(word_idx, right, self._never)
            trees.update(word_idx, left, self._rank(merged_ids, rows[word_idx, after]))
            trees.update(
                word_idx, before, self._rank(rows[word_idx, before], merged_ids)
            )


class _SegmentTrees:
    """One segment tree per word, in heap order. Each node packs a rank (high bits) and a position (low bits)."""

    def __init__(self, ranks: np.ndarray, height: int):
        self._height = height
        self._width = 2**height
        self._levels = np.arange(height)[:, None]
        self._nodes = np.empty((len(ranks), 2 * self._width), np.int64)
        self._nodes[:, self._width :] = (ranks << height) + np.arange(self._width)
        for level_start in 2 ** np.arange(height)[::-1]:
            children = self._nodes[:, 2 * level_start : 4 * level_start]
            self._nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

    def least(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each given word."""
        return np.divmod(self._nodes[word_idx, 1], self._width)

    def update(
        self, word_idx: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Update one leaf per word, setting each ancestor to the minimum of that leaf and the siblings along the path."""
        nodes = self._nodes.ravel()
        offsets = word_idx * (2 * self._width)
        path = (positions + self._width) >> self._levels
        leaves = (ranks << self._height) + positions
        nodes[offsets + path[0]] = leaves
        nodes[offsets + (path >> 1)] = np.minimum(
            np.minimum.accumulate(nodes[offsets + (path ^ 1)]), leaves
        )
