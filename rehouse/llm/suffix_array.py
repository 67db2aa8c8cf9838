"""A suffix array over the token ids of one shard, with batched pattern search."""

from __future__ import annotations

import numpy as np

from rehouse.llm.arrays import run_start_mask

TOKENS_PER_COMPARISON = 1 << 20


class SuffixArray:
    """The suffixes of ``tokens``, sorted on their first ``depth`` tokens using prefix doubling.

    Token ids are positive. All other values are separators: no suffix starts at one, and ``tokens`` must end with one.
    Patterns must end with a separator smaller than any in ``tokens``.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens = tokens
        self.starts = np.flatnonzero(tokens > 0)
        # Each separator gets a unique rank below all token ranks, so suffix comparisons stop at a separator.
        ranks = np.arange(-len(tokens), 0)
        indices = np.arange(len(self.starts))
        keys = tokens[self.starts].astype(np.int64)
        prefix_len = 1
        while len(indices):
            order = np.argsort(keys)
            self.starts[indices] = suffixes = self.starts[indices[order]]
            if prefix_len >= depth:
                break
            is_run_start = run_start_mask(keys[order])
            ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, indices, 0))
            is_tied = ~(is_run_start & np.roll(is_run_start, -1))
            indices = indices[is_tied]
            suffixes = suffixes[is_tied]
            keys = ranks[suffixes] * 2 * len(tokens) + ranks[suffixes + prefix_len]
            prefix_len = 2 * prefix_len

    def bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        right: bool = False,
    ) -> np.ndarray:
        """Return the lower bound (upper bound if ``right``) of the suffixes starting with each ``patterns`` slice."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.starts))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            lcp = self.common_lengths(middle, patterns, starts[active], lengths[active])
            is_smaller = (
                self.tokens[self.starts[middle] + lcp] < patterns[starts[active] + lcp]
            )
            go_right = np.where(lcp == lengths[active], right, is_smaller)
            low[active[go_right]], high[active[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
        return low

    def common_lengths(
        self,
        indices: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of the suffix at each index and its slice of ``patterns``."""
        suffixes = self.starts[indices]
        lcp = np.zeros(len(indices), np.int64)
        active = np.arange(len(indices))
        width = 2
        while len(active):
            offsets = lcp[active, None] + np.arange(width)
            suffix_tokens = self.tokens.take(
                suffixes[active, None] + offsets, mode="clip"
            )
            mismatches = suffix_tokens != patterns.take(
                starts[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch & (lcp[active] < lengths[active])]
            width = min(4 * width, TOKENS_PER_COMPARISON // (len(active) + 1) + 1)
        return np.minimum(lcp, lengths)
