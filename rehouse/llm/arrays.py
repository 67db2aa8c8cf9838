"""Ragged arrays and hashes in numpy, for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ values >> np.uint64(30)) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is several times faster here than the hashing in ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts in a row, and their offsets. Null counts as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def pieces(
    values: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Consecutive slices of at most ``max_bytes``. A larger row is a slice of its own."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from pieces(values[: len(values) // 2], max_bytes)
        yield from pieces(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values
