"""Discover candidate keys and foreign keys by profiling the data."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import literal, quoted
from rehouse.operators.frames import literal_frame, union_all

BITS_PER_MASK = 63


def find_approximate_keys(df: DataFrame, min_uniqueness: float) -> DataFrame:
    """Find the minimal column sets whose distinct count is at least ``min_uniqueness`` times the distinct row count.

    Candidates are evaluated in order of size, with one scan per size. A candidate is pruned if it contains an
    approximate key, or if the distinct counts of its subsets show that it cannot reach the threshold.
    """
    columns = tuple(df.columns)
    counts = _distinct_counts(df, list({columns, *itertools.combinations(columns, 1)}))
    n_distinct_rows = counts[columns]
    keys: list[tuple[str, ...]] = []
    for size in range(1, len(columns) + 1 if n_distinct_rows else 0):
        column_sets = itertools.combinations(columns, size)
        minimal_sets = [
            column_set
            for column_set in column_sets
            if not any(set(key) < set(column_set) for key in keys)
        ]
        candidates = [
            column_set
            for column_set in minimal_sets
            if _distinct_upper_bound(column_set, counts)
            >= min_uniqueness * n_distinct_rows
        ]
        counts |= _distinct_counts(
            df, [column_set for column_set in candidates if column_set not in counts]
        )
        keys += [
            column_set
            for column_set in candidates
            if counts[column_set] >= min_uniqueness * n_distinct_rows
        ]
        if not minimal_sets:
            break
    results = [(",".join(key), len(key), counts[key], n_distinct_rows) for key in keys]
    schema = "key_columns string, n_columns int, n_distinct bigint, n_variants bigint"
    return literal_frame(df.sparkSession, results, schema)


def measure_containment(
    tables: Mapping[str, DataFrame], parent_columns: Sequence[str]
) -> DataFrame:
    """For every column of ``tables``, measure the fraction of its distinct values found in each parent column.

    Columns are named ``table.column`` and must all have the same type. A single shuffle builds, for each value, a
    bitmask of the columns that contain it. The counts for all column pairs are derived from those bitmasks.
    """
    qualified_names = [
        f"{table}.{name}" for table, df in tables.items() for name in df.columns
    ]
    unpivoted_dfs = []
    for table, df in tables.items():
        stack_args = ", ".join(
            f"{qualified_names.index(f'{table}.{name}')}, {quoted(name)}"
            for name in df.columns
        )
        unpivoted_dfs.append(
            df.selectExpr(f"stack({len(df.columns)}, {stack_args}) AS (place, value)")
        )
    bit_sql = f"shiftleft(1L, place % {BITS_PER_MASK})"
    masks = [
        F.expr(
            f"bit_or(IF(place div {BITS_PER_MASK} = {word}, {bit_sql}, 0)) AS mask{word}"
        )
        for word in range(math.ceil(len(qualified_names) / BITS_PER_MASK))
    ]
    masks_df = (
        union_all(unpivoted_dfs)
        .where("value IS NOT NULL")
        .groupBy("value")
        .agg(*masks)
        .drop("value")
    )

    def intersection_count_sql(*columns: str) -> str:
        bit_positions = (
            divmod(qualified_names.index(name), BITS_PER_MASK) for name in columns
        )
        return f"coalesce(sum(n * {' * '.join(f'getbit(mask{word}, {bit})' for word, bit in bit_positions)}), 0)"

    pairs_sql = ", ".join(
        f"""struct({literal(child)} AS child_column, {literal(parent)} AS parent_column,
            {intersection_count_sql(child)} AS n_child, {intersection_count_sql(parent)} AS n_parent, {intersection_count_sql(child, parent)} AS n_shared)"""
        for child, parent in itertools.product(qualified_names, parent_columns)
        if child != parent
    )
    return (
        masks_df.groupBy(*masks_df.columns)
        .agg(F.count("*").alias("n"))
        .selectExpr(f"array({pairs_sql}) AS pairs")
        .selectExpr("inline(pairs)")
        .selectExpr(
            "*",
            "try_divide(n_shared, n_child) AS containment",
            "try_divide(n_shared, n_parent) AS coverage",
        )
    )


def _distinct_counts(
    df: DataFrame, column_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    if not column_sets:
        return {}
    used_columns = [
        name
        for name in df.columns
        if any(name in column_set for column_set in column_sets)
    ]
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    quoted(name) if name in column_set else "NULL"
                    for name in used_columns
                ),
            ]
        )
        for index, column_set in enumerate(column_sets)
    )
    counts_by_index = dict(
        df.selectExpr(f"stack({len(column_sets)}, {stack_args})")
        .distinct()
        .groupBy("col0")
        .count()
        .collect()
    )
    return {
        column_set: counts_by_index.get(index, 0)
        for index, column_set in enumerate(column_sets)
    }


def _distinct_upper_bound(
    column_set: tuple[str, ...], counts: Mapping[tuple[str, ...], int]
) -> int:
    """Return an upper bound on a column set's distinct count, based on the known counts of its subsets."""
    bounds = [math.prod(counts[name,] for name in column_set)]
    for name in column_set:
        subset = tuple(other for other in column_set if other != name)
        if subset in counts:
            bounds.append(counts[subset] * counts[name,])
    return min(bounds)
