"""Range-partition a keyed table into a bounded number of directories, one per key range.

The partitions affected by a batch, and their new boundaries, are derived from the batch's keys and a few quantiles
stored with each partition. Planning a write does not scan any stored rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import quoted
from rehouse.functions.types import digits
from rehouse.session import shuffle_partitions
from rehouse.storage.layout import Part, Table

# Target range count and minimum rows per range. A table with over twice the target count is fully repartitioned.
N_RANGES = 256
MIN_RANGE_ROWS = 2_000_000
QUANTILES_PER_PART = 16
SLOTS_PER_TASK = 4

# The columns by which :meth:`RewritePlan.dealt` repartitions rows.
PARTITION_COLUMNS = ("_range", "_slot")


@dataclass(frozen=True)
class RewritePlan:
    """A plan to replace ``stale`` partitions with new ones that begin at ``starts``, leaving ``kept`` ones unchanged."""

    key: Sequence[str]
    position: str
    kept: list[Part]
    stale: list[Part]
    starts: list[int | None]

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for writing. Grouping them by ``PARTITION_COLUMNS`` and the key needs no further shuffle."""
        n_buckets = math.ceil(
            SLOTS_PER_TASK * shuffle_partitions(rows.sparkSession) / len(self.starts)
        )
        bucket_expr = (
            f"pmod(xxhash64({', '.join(map(quoted, self.key))}), {n_buckets}) AS _slot"
        )
        return (
            _with_range(rows, self.position, self.starts)
            .selectExpr("*", bucket_expr)
            .repartition(*PARTITION_COLUMNS)
        )


def plan_rewrite(table: Table, keys_df: DataFrame) -> RewritePlan | None:
    """Plan which partitions to rewrite for rows with the given keys. Return None if there are no keys."""
    position = _position(table, keys_df.columns)
    is_partitioned = table.filed_by == position and 0 < len(table.parts) <= 2 * N_RANGES
    part_groups = [[part] for part in table.parts] if is_partitioned else [table.parts]
    starts = [None, *(group[0].start for group in part_groups[1:])]
    cast_exprs = [
        f"try_cast({quoted(name)} AS {table.columns[table.column_named(name)]})"
        for name in keys_df.columns
    ]
    n_keys, affected_ranges, quantiles = (
        _with_range(
            keys_df.selectExpr(*cast_exprs).toDF(*keys_df.columns), position, starts
        )
        .select(
            F.count("*"),
            F.collect_set("_range"),
            position_quantiles(position, 4 * N_RANGES),
        )
        .first()
    )
    if not n_keys:
        return None
    stale_parts = [part for index in affected_ranges for part in part_groups[index]]
    weighted_quantiles = [(quantile, n_keys / len(quantiles)) for quantile in quantiles]
    weighted_quantiles += [
        (quantile, part.n_rows / len(part.marks))
        for part in stale_parts
        if is_partitioned
        for quantile in part.marks
    ]
    split_points = _find_split_points(
        sorted(weighted_quantiles),
        max(MIN_RANGE_ROWS, (table.n_rows + n_keys) / N_RANGES),
    )
    new_starts = sorted(
        {*split_points, *(starts[index] for index in affected_ranges)}, key=lowest_first
    )
    return RewritePlan(
        keys_df.columns,
        position,
        [part for part in table.parts if part not in stale_parts],
        stale_parts,
        new_starts,
    )


def is_partitioned_by(table: Table, key: Sequence[str]) -> bool:
    return table.filed_by == _position(table, key)


def position_quantiles(position: str, n_quantiles: int = QUANTILES_PER_PART) -> Column:
    """Build an aggregate that approximates the median position in each of ``n_quantiles`` equal-frequency bins."""
    probabilities = ",".join(
        str((index + 0.5) / n_quantiles) for index in range(n_quantiles)
    )
    return F.expr(
        f"percentile_approx({position}, CAST(split('{probabilities}', ',') AS array<double>), {8 * n_quantiles})"
    )


def lowest_first(start: int | None) -> float:
    return -math.inf if start is None else start


def _position(table: Table, key: Sequence[str]) -> str:
    """Build SQL that maps a key to a deterministic numeric position for range partitioning.

    Numeric keys preserve their order, so recent keys are co-located. Widening a numeric type does not affect positions.
    Any other type change alters this expression, which invalidates the existing partitioning.
    """
    key_types = {name: table.columns[name] for name in map(table.column_named, key)}
    cast_exprs = [
        f"CAST({quoted(name)} AS {'double' if digits(type_) else type_})"
        for name, type_ in key_types.items()
    ]
    if digits(key_types[table.column_named(key[0])]):
        return f"coalesce(floor({cast_exprs[0]}), 0)"
    return f"shiftright(xxhash64({', '.join(cast_exprs)}), 12)"


def _with_range(
    rows: DataFrame, position: str, starts: Sequence[int | None]
) -> DataFrame:
    """Add ``_range``, the index of the last range start at or below each row's position, using binary search.

    The search is unrolled into one projection per step, since Spark would interpret a loop instead of compiling it.
    """
    bounds = f"CAST(split('{','.join(map(str, starts[1:]))}', ',') AS array<bigint>)"
    indexed_df = rows.selectExpr("*", f"{position} AS _position", "0 AS _range")
    for step in (
        1 << power for power in reversed(range((len(starts) - 1).bit_length()))
    ):
        meets_lower_bound = f"_position >= get({bounds}, _range + {step - 1})"
        indexed_df = indexed_df.withColumn(
            "_range", F.expr(f"_range + IF({meets_lower_bound}, {step}, 0)")
        )
    return indexed_df.drop("_position")


def _find_split_points(
    weighted_quantiles: Sequence[tuple[int, float]], rows_per_range: float
) -> list[int]:
    """Return the quantiles at which the cumulative row count has reached another multiple of ``rows_per_range``."""
    range_ids = [
        total // rows_per_range
        for total in itertools.accumulate(
            (weight for _, weight in weighted_quantiles), initial=0
        )
    ]
    return [
        quantile
        for (quantile, _), previous, current in zip(
            weighted_quantiles[1:], range_ids, range_ids[1:]
        )
        if current > previous
    ]
