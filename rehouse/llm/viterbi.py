"""Streaming Viterbi segmentation of strings into pieces, vectorized with one string per lane."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

CODE_POINT_BITS = 21


class Segmenter(ABC):
    """Viterbi search over distinct ``pieces``. The id after the last piece, ``unknown``, matches any single character.

    Pieces are matched with an Aho-Corasick automaton, whose state is the longest suffix of the input so far that is a
    prefix of a piece. The best path to each position is summarized by one integer path value, 0 for the empty path.
    """

    def __init__(self, pieces: Sequence[str]):
        self.unknown = len(pieces)
        self.longest = max(map(len, pieces))
        self.lengths = np.array([*map(len, pieces), 1])
        prefix_set = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        prefixes = sorted(prefix_set, key=lambda prefix: (len(prefix), prefix))
        states, piece_ids = (
            {text: i for i, text in enumerate(texts)} for texts in (prefixes, pieces)
        )

        # Ordering prefixes by (length, text) also leaves their incoming transition keys sorted.
        self.moves = np.array(
            [
                -1,
                *(
                    states[text[:-1]] << CODE_POINT_BITS | ord(text[-1])
                    for text in prefixes[1:]
                ),
            ]
        )
        self.depths, self.n_endings, self.shorter = np.zeros(
            (3, len(prefixes)), np.int64
        )
        self.endings = np.full(
            (len(prefixes), self.longest + 1), self.unknown, np.int32
        )
        for state, prefix in enumerate(prefixes):
            suffixes = [prefix[start:] for start in range(len(prefix))]
            matches = [piece_ids[suffix] for suffix in suffixes if suffix in piece_ids]
            self.depths[state], self.n_endings[state] = len(prefix), len(matches)
            self.endings[state, : len(matches)] = matches
            self.shorter[state] = next(
                (states[suffix] for suffix in suffixes[1:] if suffix in states), 0
            )

    def stream(
        self, steps: Iterable[np.ndarray], n_lanes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Consume one code point per lane at each step, yielding (lanes, end positions, pieces) as they become final.

        Only paths ending within a lane's matched prefix can be extended, so only their values are kept. Once those
        paths converge in the traceback, everything before the convergence point is emitted and discarded.
        """
        lanes = np.arange(n_lanes)
        states = np.zeros(n_lanes, np.int64)
        committed = np.zeros(n_lanes, np.int64)
        path_values = np.zeros((1 << self.longest.bit_length(), n_lanes), np.int64)
        backpointers = []
        n_discarded = 0
        buffer_limit = self.longest
        ring_mask = len(path_values) - 1
        for position, codes in enumerate(steps, 1):
            states = self._advance(states, codes)
            candidates = self.endings[states, : self.n_endings[states].max() + 1]
            starts = (position - self.lengths.take(candidates)) & ring_mask
            best, new_values = self._choose(
                path_values.take(starts * n_lanes + lanes[:, None]), candidates
            )
            path_values[position & ring_mask] = new_values[lanes, best]
            backpointers.append(candidates[lanes, best])
            if len(backpointers) > buffer_limit:
                converged_at = self._meeting_points(
                    np.array(backpointers), self.depths[states]
                )
                yield from self._trace(
                    np.array(backpointers), committed, converged_at, n_discarded
                )
                n_done = converged_at.min()
                backpointers = backpointers[n_done:]
                committed = converged_at - n_done
                n_discarded = n_discarded + n_done
                buffer_limit = self.longest + 2 * len(backpointers)
        yield from self._trace(
            np.array(backpointers),
            committed,
            np.full(n_lanes, len(backpointers)),
            n_discarded,
        )

    @abstractmethod
    def _choose(
        self, path_values: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each lane's best candidate, and the path value after appending each candidate.

        A lane's candidates are the pieces ending at the current position, longest first, followed by ``unknown``.
        ``path_values`` holds the values at their start positions.
        """

    def _advance(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Advance each state by one character, following failure links until a transition exists or none is left."""
        next_states = np.zeros_like(states)
        lanes = np.arange(len(states))
        while len(lanes):
            transitions = states << CODE_POINT_BITS | codes[lanes]
            targets = self.moves.searchsorted(transitions, "right") - 1
            exists = self.moves[targets] == transitions
            next_states[lanes[exists]] = targets[exists]
            retry = ~exists & (states > 0)
            lanes = lanes[retry]
            states = self.shorter[states[retry]]
        return next_states

    def _meeting_points(
        self, backpointers: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Return each lane's convergence point: the last position shared by all paths ending in its matched prefix."""
        cursors = len(backpointers) - np.minimum(
            np.arange(depths.max() + 1)[:, None], depths
        )
        while (is_ahead := cursors > cursors.min(axis=0)).any():
            cursors -= (
                is_ahead
                * self.lengths[np.take_along_axis(backpointers, cursors - 1, axis=0)]
            )
        return cursors[0]

    def _trace(
        self,
        backpointers: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        offset: int,
    ) -> Iterator[tuple]:
        """Backtrack each lane's path from ``ends`` to ``starts``, yielding its pieces in reverse order."""
        lanes = np.arange(len(ends))
        while (has_more := ends > starts[lanes]).any():
            lanes, ends = lanes[has_more], ends[has_more]
            pieces = backpointers[ends - 1, lanes]
            yield lanes, offset + ends, pieces
            ends = ends - self.lengths[pieces]


class MinCostPath(Segmenter):
    """Finds the segmentation that minimizes the sum of integer ``costs``. Ties go to the longer last piece."""

    def __init__(self, pieces: Sequence[str], costs: Sequence[int], unknown_cost: int):
        super().__init__(pieces)
        self.costs = np.array([*costs, unknown_cost], np.int64)

    def _choose(
        self, path_values: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        total_costs = path_values + self.costs.take(candidates)
        return total_costs.argmin(axis=1), total_costs
