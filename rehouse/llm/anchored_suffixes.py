"""Minimizer-anchored suffix records for finding duplicate windows in text.

Sorting one suffix per byte would shuffle hundreds of times the corpus size. Instead, each window selects a
content-defined anchor (its minimizer), so identical windows select the same offset and adjacent windows usually share
an anchor. Only the suffixes at anchors are sorted, and each record stores the bytes of the windows anchored there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rehouse.llm.arrays import GOLDEN_GAMMA, run_start_mask
from rehouse.llm.multikey_sort import common_prefix_lengths, multikey_ranks

# Batches are sized to fit in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15
SUFFIXES_PER_BATCH = 1 << 11


class SuffixLayout:
    """Suffix record layout for windows of ``length`` bytes that start up to ``reach`` bytes before their anchor.

    A record stores the ``lead`` bytes common to all its windows, the context ``after`` and ``before`` the lead, the
    ``nearest`` and ``farthest`` window starts as offsets back from the anchor, and its source location. Records sort
    as raw bytes.
    """

    def __init__(self, length: int, reach: int):
        self.length = length
        self.reach = reach
        self.n_lead = length - reach
        self.n_content = math.ceil((length + reach) / 8) * 8 + 8
        segments = [
            ("lead", self.n_lead),
            ("after", reach),
            ("before", reach),
            ("padding", -(length + reach) % 8),
        ]
        int_fields = [
            ("nearest", ">i4"),
            ("farthest", ">i4"),
            ("id", ">i8"),
            ("digest", ">i8"),
            ("position", ">i8"),
        ]
        self.dtype = np.dtype(
            [(name, "u1", (size,)) for name, size in segments] + int_fields
        )

    def narrower(self) -> SuffixLayout:
        """Return the next layout, with a smaller reach and a longer lead. The final layout's lead is a full window."""
        return SuffixLayout(
            self.length, math.isqrt(self.reach) if self.reach > 16 else 0
        )

    def sort_keys(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes.view(f"S{self.dtype.itemsize}")

    def content(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the records as a byte matrix, excluding the source location fields."""
        return suffixes.view(np.uint8).reshape(-1, self.dtype.itemsize)[
            :, : self.n_content
        ]

    def of_texts(
        self, data: bytes, offsets: np.ndarray, ids: np.ndarray, digests: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield record batches covering every window of the texts in ``data``, delimited by ``offsets``."""
        anchors, first_starts = self._minimizers(data)
        last_starts = np.append(first_starts[1:] - 1, len(data) - self.length)[
            : len(first_starts)
        ]
        text_idx = np.searchsorted(offsets, anchors, "right") - 1
        nearest = anchors - np.minimum(last_starts, offsets[text_idx + 1] - self.length)
        farthest = anchors - np.maximum(first_starts, offsets[text_idx])
        source_fields = {
            "id": ids[text_idx],
            "digest": digests[text_idx],
            "position": anchors - offsets[text_idx],
        }
        return self._cut(
            np.frombuffer(data, np.uint8),
            anchors,
            nearest=nearest,
            farthest=farthest,
            **source_fields,
        )

    def of_wider(
        self, source_layout: SuffixLayout, suffixes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Convert records from a wider layout to this one. Identical windows still get identical offsets."""
        contexts = np.hstack([suffixes[field] for field in ("before", "lead", "after")])
        for shift in range(0, source_layout.reach + 1, self.reach + 1):
            yield from self._cut(
                contexts.ravel(),
                np.arange(len(contexts)) * contexts.shape[1]
                + source_layout.reach
                - shift,
                nearest=np.maximum(suffixes["nearest"] - shift, 0),
                farthest=np.minimum(suffixes["farthest"] - shift, self.reach),
                id=suffixes["id"],
                digest=suffixes["digest"],
                position=suffixes["position"] - shift,
            )

    def repeats(self, suffixes: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the spans of duplicate windows and the index of the first record with each distinct content."""
        ranks = multikey_ranks(self.content(suffixes))
        _, first_idx, group_ids, counts = np.unique(
            ranks, return_index=True, return_inverse=True, return_counts=True
        )
        matches_previous = (
            common_prefix_lengths(suffixes["lead"][first_idx]) == self.n_lead
        )
        shares_lead = matches_previous | np.roll(matches_previous, -1)

        nearest, farthest = np.zeros(len(first_idx), np.int64), np.full(
            len(first_idx), -1
        )
        nearest[shares_lead], farthest[shares_lead] = self._repeated_offsets(
            suffixes[first_idx[shares_lead]]
        )
        is_duplicate = counts[group_ids] > 1
        nearest = np.where(is_duplicate, suffixes["nearest"], nearest[group_ids])
        farthest = np.where(is_duplicate, suffixes["farthest"], farthest[group_ids])
        spans = {
            "id": suffixes["id"],
            "digest": suffixes["digest"],
            "start": suffixes["position"] - farthest,
            "end": suffixes["position"] - nearest + self.length,
        }
        return {
            name: values[farthest >= 0].astype(np.int64)
            for name, values in spans.items()
        }, first_idx

    def _repeated_offsets(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of the nearest and farthest windows that each record shares with another record.

        The records must be distinct and sorted. Two windows are equal if their records have a sufficient longest
        common prefix (LCP) both forward and backward from the anchor.
        """
        lcp = common_prefix_lengths(self.content(suffixes)[:, : self.length])
        backward = suffixes["before"][:, ::-1]
        order = np.argsort(multikey_ranks(backward))
        back_lcp = common_prefix_lengths(backward[order])
        back_ranks = np.argsort(order)
        min_offsets = suffixes["nearest"].astype(np.int64)
        max_offsets = suffixes["farthest"].astype(np.int64)
        nearest = np.full(len(suffixes), self.reach)
        farthest = np.full(len(suffixes), -1)
        for offset in range(self.reach + 1):
            is_start = lcp < self.length - offset
            rows = np.flatnonzero(
                (min_offsets <= offset)
                & (offset <= max_offsets)
                & ~(is_start & np.roll(is_start, -1))
            )
            keys = (
                np.cumsum(is_start)[rows] * (len(suffixes) + 1)
                + np.cumsum(back_lcp < offset)[back_ranks[rows]]
            )
            _, group_ids, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            duplicates = rows[counts[group_ids] > 1]
            nearest[duplicates], farthest[duplicates] = (
                np.minimum(nearest[duplicates], offset),
                offset,
            )
        return nearest, farthest

    def _minimizers(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor position and the start of the first window that selects it."""
        ngrams = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        n_windows = len(data) - self.length + 1
        unused_bits = np.uint64(8 * max(8 - self.n_lead, 0))
        tail_ngrams = ngrams[max(self.n_lead - 8, 0) :]
        batches = [np.empty((2, 0), np.int64)]
        for start in range(0, n_windows, WINDOWS_PER_BATCH):
            stop = min(start + WINDOWS_PER_BATCH, n_windows) + self.reach
            hashes = (
                ngrams[start:stop] * GOLDEN_GAMMA + tail_ngrams[start:stop]
                << unused_bits
            ) * GOLDEN_GAMMA
            minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
                start, stop, dtype=np.uint64
            )
            width = 1
            while step := min(width, self.reach + 1 - width):
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            run_starts = np.flatnonzero(run_start_mask(minima))
            batches.append(
                np.stack((minima[run_starts].astype(np.uint32), start + run_starts))
            )
        anchors, first_starts = np.hstack(batches)
        return anchors[run_start_mask(anchors)], first_starts[run_start_mask(anchors)]

    def _cut(
        self, data: np.ndarray, anchors: np.ndarray, **numbers: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield record batches for anchors with at least one window, zeroing the bytes outside their windows."""
        valid_idx = np.flatnonzero(numbers["nearest"] <= numbers["farthest"])
        contexts = sliding_window_view(
            np.pad(data, (self.reach, self.length)), self.reach + self.length
        )
        prefix_masks = np.tri(self.reach + 1, self.reach, -1, np.uint8)
        suffix_masks = prefix_masks[:, ::-1].copy()
        for start in range(0, len(valid_idx), SUFFIXES_PER_BATCH):
            batch_idx = valid_idx[start : start + SUFFIXES_PER_BATCH]
            suffixes = np.zeros(len(batch_idx), self.dtype)
            context = contexts[anchors[batch_idx]]
            for name, values in numbers.items():
                suffixes[name] = values[batch_idx]
            suffixes["before"] = (
                context[:, : self.reach] * suffix_masks[suffixes["farthest"]]
            )
            suffixes["lead"] = context[:, self.reach : self.length]
            suffixes["after"] = (
                context[:, self.length :]
                * prefix_masks[self.reach - suffixes["nearest"]]
            )
            yield suffixes
