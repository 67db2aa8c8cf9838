"""Byte-pair encoding (BPE) segmentation as a Viterbi search.

BPE encodes a text as a given sequence of pieces if and only if every adjacent pair, encoded on its own, yields those
same two pieces (Berglund and van der Merwe, 2023). Each transition between pieces is therefore either valid (zero
cost) or invalid, and exactly one valid path reaches each boundary. The search finds it from left to right, without
holding or merging a whole text.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rehouse.llm.viterbi import Segmenter

# Number of cache slots (a prime; 16 MB in total). An entry evicted by a collision is recomputed on demand.
MAX_REMEMBERED = 2_000_003


class MergeState(NamedTuple):
    """One state in a piece's merge sequence: its first and last symbols and the rank of the next merge."""

    first: str
    last: str
    next_rank: float


class MergePath(Segmenter):
    """BPE segmenter that applies the lowest of the ``ranks`` first, breaking ties by leftmost position.

    A path's Viterbi state is the id of its last piece plus one, or 0 after an unknown character.
    """

    def __init__(self, ranks: Mapping[str, float]):
        super().__init__(list(ranks))
        self.transitions = _TransitionCache(ranks)

    def _choose(
        self, states: np.ndarray, options: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states * (self.unknown + 1) + options
        best = np.zeros(len(options), np.int64)
        pending = np.arange(len(options))
        while len(pending):
            pending = pending[~self.transitions.are_free(keys[pending, best[pending]])]
            best[pending] += 1
        return best, np.where(options == self.unknown, 0, options + 1)


class _TransitionCache:
    """Lazily computed cache of whether the transition from a state to a piece is valid."""

    def __init__(self, ranks: Mapping[str, float]):
        self.ranks, self.pieces = dict(ranks), list(ranks)
        self.stages: dict[str, list[MergeState]] = {}

    @functools.cached_property
    def remembered(self) -> np.ndarray:
        """Cache slots holding ``2 * key + is_valid``. Allocated lazily to avoid serializing them with the tasks."""
        return np.full(MAX_REMEMBERED, -1, np.int64)

    def are_free(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % len(self.remembered)
        entries = self.remembered.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            missing_keys = keys[misses].tolist()
            computed = {key: 2 * key + self._is_free(key) for key in set(missing_keys)}
            entries[misses] = self.remembered[slots[misses]] = [
                computed[key] for key in missing_keys
            ]
        return entries & 1 == 1

    def _is_free(self, key: int) -> bool:
        state, piece_id = divmod(key, len(self.pieces) + 1)
        if piece_id == len(self.pieces):
            return True
        piece = self.pieces[piece_id]
        stages = self._stages_of(piece)
        is_reachable = stages[-1].first == piece
        return is_reachable and (
            not state
            or self._stay_apart(self._stages_of(self.pieces[state - 1]), stages)
        )

    def _stay_apart(self, left: list[MergeState], right: list[MergeState]) -> bool:
        """Return whether two adjacent pieces finish their own merges with no merge across their boundary."""
        left_idx = right_idx = 0
        while True:
            (_, left_symbol, left_rank), (right_symbol, _, right_rank) = (
                left[left_idx],
                right[right_idx],
            )
            if (
                left_rank
                > self.ranks.get(left_symbol + right_symbol, math.inf)
                <= right_rank
            ):
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < math.inf:
                left_idx += 1
            else:
                return True

    def _stages_of(self, piece: str) -> list[MergeState]:
        if piece not in self.stages:
            symbols = list(piece)
            stages = self.stages.setdefault(piece, [])
            while True:
                ranked = (
                    (self.ranks.get("".join(pair), math.inf), pos)
                    for pos, pair in enumerate(pairwise(symbols))
                )
                rank, pos = min(ranked, default=(math.inf, 0))
                stages.append(MergeState(symbols[0], symbols[-1], rank))
                if rank == math.inf:
                    break
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return self.stages[piece]
