"""Measure approximate functional dependencies between the columns of a denormalized table.

Rows are dictionary-encoded and partitioned into blocks once (see :mod:`rehouse.operators.value_blocks`). Each group
is then counted within a single block, unless all its values are frequent. Only the counts of those few groups are
shuffled.
"""

from __future__ import annotations

import functools
import itertools
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.operators.frames import literal_frame
from rehouse.operators.value_blocks import (
    NO_ANCHOR,
    Batches,
    Block,
    EncodedTable,
    read_blocks,
    dictionary_encode,
)
from rehouse.storage.scratch import materialize

# Zero-based column positions in the table.
ColumnIndices = tuple[int, ...]

SORTED_BITS = 63
# The low MARK_BITS bits of an id are its fingerprint (mark). Rows are compared MARKS_PER_WORD fingerprints at a time.
MARK_BITS, MARKS_PER_WORD = 4, 15
MARK_MASK = (1 << MARK_BITS) - 1

_COUNT_SCHEMA = "number bigint, value binary, dependent bigint, n bigint"
_COUNT_ARROW_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "value": pa.binary(),
        "dependent": pa.int64(),
        "n": pa.int64(),
    }
)


class DeterminantStats(NamedTuple):
    """A determinant's non-null row count and distinct count, with a lower bound on the violations per dependent."""

    n_records: int
    n_values: int
    least_exceptions: dict[int, int]


class _SharedGroups(NamedTuple):
    """Partial counts for groups whose determinant value also occurs in other blocks.

    ``ids`` holds the determinant's value ids and ``sizes`` the group sizes in this block. ``dependents`` holds the
    dependent's value ids when the groups themselves span blocks.
    """

    ids: list[np.ndarray]
    sizes: np.ndarray
    dependents: np.ndarray | None = None


_Counts = Iterator[tuple[tuple, int | _SharedGroups]]


def functional_dependencies(
    rows: DataFrame, encoded: EncodedTable | None = None
) -> DataFrame:
    """Measure how closely ``determinant`` -> ``dependent`` holds for each ordered pair of columns.

    ``n_records`` counts the rows with a non-null determinant and ``n_values`` its distinct values. ``n_exceptions``
    is the minimum number of those rows to remove for the dependency to hold; a null dependent counts as a regular
    value. ``encoded`` is an optional precomputed dictionary encoding of ``rows``.
    """
    names = rows.columns
    col_indices = range(len(rows.columns))
    encoded = (
        dictionary_encode(materialize(_cast_to_strings(rows)))
        if encoded is None
        else encoded
    )
    # A column always determines itself, so pairing it with itself gives its duplicate count.
    consistent_counts = count_consistent_duplicates(
        encoded,
        [((lhs,), rhs) for lhs, rhs in itertools.product(col_indices, col_indices)],
    )
    results = []
    for lhs, rhs in itertools.permutations(col_indices, 2):
        n_records = encoded.n_filled[lhs]
        n_duplicates = consistent_counts[(lhs,), lhs]
        n_consistent = consistent_counts[(lhs,), rhs]
        results.append(
            (
                names[lhs],
                names[rhs],
                n_records,
                n_records - n_duplicates,
                n_duplicates - n_consistent,
            )
        )
    schema = "determinant string, dependent string, n_records bigint, n_values bigint, n_exceptions bigint"
    holds = F.expr("n_records > 0 AND n_exceptions = 0")
    return literal_frame(rows.sparkSession, results, schema).withColumn("holds", holds)


def compute_determinant_stats(
    encoded: EncodedTable, candidates: Mapping[ColumnIndices, Collection[int]]
) -> dict[ColumnIndices, DeterminantStats]:
    """Profile determinants and their candidate dependents in one pass, omitting determinants null in every row.

    Rows are sorted by determinant. If two adjacent rows in a group have different dependents, at least one is a
    violation, and each row is in at most two such pairs. The resulting lower bound prunes most dependencies without
    grouping by the dependent.
    """

    def count_block(block: Block) -> _Counts:
        fingerprint_words = _pack_marks(block)
        for key, dependents in candidates.items():
            if block.anchor == NO_ANCHOR:
                is_non_null = functools.reduce(
                    np.logical_and, [block.is_filled[col_index] for col_index in key]
                )
                yield (key, "records"), np.count_nonzero(is_non_null)
            if (
                block.anchor not in (NO_ANCHOR, *key)
                or not (is_owned := block.owns(key)).any()
            ):
                continue
            rows, is_group_start = _sort_rows(block, key, is_owned)
            duplicate_positions = np.flatnonzero(~is_group_start)
            if block.anchor == NO_ANCHOR:
                ids, sizes = _summarize_groups(block, key, rows, is_group_start)
                yield (key, "repeats"), _SharedGroups(ids, sizes, np.zeros_like(sizes))
            else:
                yield (key, "repeats"), len(duplicate_positions)
            previous_rows, current_rows = (
                rows[duplicate_positions - 1],
                rows[duplicate_positions],
            )
            diff_words = [
                word[previous_rows] ^ word[current_rows] for word in fingerprint_words
            ]
            for dependent in dependents:
                word_index, slot = divmod(dependent, MARKS_PER_WORD)
                yield (key, dependent), np.count_nonzero(
                    diff_words[word_index] & MARK_MASK << MARK_BITS * slot
                )

    metrics = [
        (key, metric)
        for key in candidates
        for metric in ("records", "repeats", *candidates[key])
    ]
    totals = _aggregate_block_counts(
        encoded, metrics, set().union(*candidates), count_block
    )
    return {
        key: DeterminantStats(
            n,
            n - totals[key, "repeats"],
            {dependent: (totals[key, dependent] + 1) // 2 for dependent in dependents},
        )
        for key, dependents in candidates.items()
        if (n := totals[key, "records"])
    }


def count_consistent_duplicates(
    encoded: EncodedTable, dependencies: Sequence[tuple[ColumnIndices, int]]
) -> Counter:
    """Count the maximum number of duplicate determinant values that are consistent with each dependency.

    Each determinant value contributes the size of its largest group of equal dependents, minus one.
    ``dependencies`` must be distinct (determinant, dependent) pairs.
    """
    if not dependencies:
        return Counter()

    def count_block(block: Block) -> _Counts:
        for key, dependent in dependencies:
            if block.anchor not in (NO_ANCHOR, *key, dependent):
                continue
            is_owned = block.owns(key)
            if block.anchor == NO_ANCHOR:
                is_owned = is_owned & (
                    block.is_common[dependent] | ~block.is_filled[dependent]
                )
            if not is_owned.any():
                continue
            (*key_ids, dependent_ids), sizes = _summarize_groups(
                block,
                (*key, dependent),
                *_sort_rows(block, (*key, dependent), is_owned),
            )
            if block.anchor == NO_ANCHOR:
                yield (key, dependent), _SharedGroups(key_ids, sizes, dependent_ids)
                continue
            group_starts = np.flatnonzero(
                functools.reduce(np.logical_or, map(_is_new, key_ids))
            )
            max_sizes = np.maximum.reduceat(sizes, group_starts)
            if block.anchor in key:
                yield (key, dependent), max_sizes.sum() - len(max_sizes)
            else:
                yield (key, dependent), _SharedGroups(
                    [ids[group_starts] for ids in key_ids], max_sizes
                )

    return _aggregate_block_counts(
        encoded,
        dependencies,
        {
            col_index
            for key, dependent in dependencies
            for col_index in (*key, dependent)
        },
        count_block,
    )


def _cast_to_strings(rows: DataFrame) -> DataFrame:
    renamed_df = rows.toDF(
        *(f"text{col_index}" for col_index in range(len(rows.columns)))
    )
    return renamed_df.select(
        *(F.col(name).cast("string") for name in renamed_df.columns)
    )


def _aggregate_block_counts(
    encoded: EncodedTable,
    metrics: Sequence,
    anchors: set[int],
    count_block: Callable[[Block], _Counts],
) -> Counter:
    """Sum each metric's per-block counts, plus the duplicates in the largest group of each value that spans blocks."""
    metric_ids = {metric: metric_id for metric_id, metric in enumerate(metrics)}
    n_common = encoded.n_common

    def count_partition(batches: Batches) -> Batches:
        local_totals = np.zeros(len(metric_ids), np.int64)
        for block in read_blocks(batches, n_common):
            for metric, result in count_block(block):
                if isinstance(result, _SharedGroups):
                    yield _build_count_batch(
                        np.full(len(result.sizes), metric_ids[metric]),
                        _pack_ids(result.ids),
                        *result[1:],
                    )
                else:
                    local_totals[metric_ids[metric]] += result
        nonzero_metric_ids = np.flatnonzero(local_totals)
        yield _build_count_batch(
            nonzero_metric_ids,
            pa.nulls(len(nonzero_metric_ids), pa.binary()),
            local_totals[nonzero_metric_ids],
            np.zeros_like(nonzero_metric_ids),
        )

    partial_counts_df = encoded.blocks.where(
        F.col("anchor").isin(NO_ANCHOR, *anchors)
    ).mapInArrow(count_partition, _COUNT_SCHEMA)
    group_sizes_df = partial_counts_df.groupBy("number", "value", "dependent").agg(
        F.expr("IF(dependent IS NULL, max(n), sum(n)) AS n")
    )
    max_sizes_df = group_sizes_df.groupBy("number", "value").agg(F.max("n").alias("n"))
    totals_df = max_sizes_df.groupBy("number").agg(F.expr("sum(n) - count(value)"))
    return Counter({metrics[metric_id]: n for metric_id, n in totals_df.collect()})


def _build_count_batch(
    numbers: np.ndarray,
    values: pa.Array,
    n: np.ndarray,
    dependent_ids: np.ndarray | None,
) -> pa.RecordBatch:
    dependent_ids = (
        pa.nulls(len(n), pa.int64())
        if dependent_ids is None
        else dependent_ids.astype(np.int64)
    )
    return pa.record_batch(
        [numbers, values, dependent_ids, n], schema=_COUNT_ARROW_SCHEMA
    )


def _pack_ids(ids: Sequence[np.ndarray]) -> pa.Array:
    """Pack the value ids of several columns into one binary value per row."""
    data = pa.py_buffer(np.stack(ids, axis=1).astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(4 * len(ids)), len(ids[0]), [None, data]
    ).cast(pa.binary())


def _pack_marks(block: Block) -> list[np.ndarray]:
    """Pack each row's column fingerprints into 64-bit words."""
    column_chunks = (
        block.ids[start : start + MARKS_PER_WORD]
        for start in range(0, len(block.ids), MARKS_PER_WORD)
    )
    return [
        sum(
            (ids & MARK_MASK).astype(np.int64) << MARK_BITS * slot
            for slot, ids in enumerate(chunk)
        )
        for chunk in column_chunks
    ]


def _sort_rows(
    block: Block, col_indices: ColumnIndices, row_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected row indices sorted by the given columns' value ids, and a mask of each group's first row."""
    rows = np.flatnonzero(row_mask)
    sort_keys = np.zeros(len(rows), np.int64)
    n_bits = 0
    for ids in [*(block.ids[col_index][rows] for col_index in col_indices), rows]:
        bit_width = int(ids.max()).bit_length()
        if n_bits + bit_width > SORTED_BITS:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
            n_bits = len(rows).bit_length()
        sort_keys <<= bit_width
        sort_keys |= ids
        n_bits += bit_width
    sort_keys.sort()
    return sort_keys & (1 << bit_width) - 1, _is_new(sort_keys >> bit_width)


def _summarize_groups(
    block: Block,
    col_indices: ColumnIndices,
    rows: np.ndarray,
    is_group_start: np.ndarray,
) -> tuple[list, np.ndarray]:
    """Return the value ids and size of each group. ``rows`` must already be sorted by group."""
    group_starts = np.flatnonzero(is_group_start)
    first_rows = rows[group_starts]
    return [block.ids[col_index][first_rows] for col_index in col_indices], np.diff(
        group_starts, append=len(rows)
    )


def _is_new(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
