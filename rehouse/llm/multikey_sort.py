"""Multikey quicksort (Bentley and Sedgewick, 1997) of byte strings, vectorized across all active partitions."""

from __future__ import annotations

import numpy as np

from rehouse.llm.arrays import lengths_to_offsets


def multikey_ranks(strings: np.ndarray) -> np.ndarray:
    """Rank each row of a byte matrix by the number of smaller rows. Equal rows get equal ranks.

    A key is eight bytes. Each partition is split three ways around a pivot key, and only the equal part advances
    to the next key, so no common prefix is compared twice.
    """
    if strings.shape[1] % 8 or strings.strides[1] != 1:
        strings = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    keys = strings.view(">u8")
    rng = np.random.default_rng(0)
    ranks, rows = np.zeros(len(keys), np.int64), np.arange(len(keys))
    sizes = np.array([len(keys)])
    depths = np.zeros(1, np.int64)
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        rows, sizes, depths = (
            rows[np.repeat(is_active, sizes)],
            sizes[is_active],
            depths[is_active],
        )
        starts, values = lengths_to_offsets(sizes)[:-1], keys[
            rows, np.repeat(depths, sizes)
        ].astype(np.uint64)
        pivots = np.repeat(values[starts + rng.integers(sizes)], sizes)
        masks = values < pivots, values == pivots, values > pivots
        less, equal, greater = (rows[mask] for mask in masks)
        n_less, n_equal, n_greater = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks
        )
        ranks[equal] += np.repeat(n_less, n_equal)
        ranks[greater] += np.repeat(n_less + n_equal, n_greater)
        rows = np.concatenate((less, equal, greater))
        sizes = np.concatenate((n_less, n_equal, n_greater))
        depths = np.concatenate((depths, depths + 1, depths))
    return ranks


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each byte matrix row and the previous row; 0 for the first."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)
