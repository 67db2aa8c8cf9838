"""Infer a third normal form (3NF) schema from a flat table's functional dependencies and populate it.

Legacy data occasionally violates its own dependencies, so each dependency may have a few exceptions. Lookup tables
store the most frequent values, and an exceptions table stores the values that differ, so the decomposition is lossless.

Minimal determinants of any size are found by level-wise search. A column set is a candidate only if all its subsets
have enough duplicates to justify a lookup table and none of its columns depends on the others.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rehouse.functions.conditions import most_frequent
from rehouse.functions.sql_text import column, quoted
from rehouse.operators.determinants import (
    ColumnIndices,
    count_consistent_duplicates,
    functional_dependencies,
    compute_determinant_stats,
)
from rehouse.operators.frames import literal_frame
from rehouse.operators.joins import lookup_join
from rehouse.operators.profiling import profile_columns
from rehouse.operators.value_blocks import dictionary_encode
from rehouse.session import map_concurrently, run_concurrently
from rehouse.storage.store import Snapshot, Store

# Minimum fraction of records that must repeat a determinant value to justify a lookup table.
MIN_REPEAT_RATIO = 0.1
# The exception rate among those repeats is capped both absolutely and relative to the rate expected by chance.
MAX_EXCEPTION_RATE = 0.05
MAX_RATIO_TO_CHANCE = 0.1
# Minimum ratio of the determinant's non-null count to the dependent column's.
MIN_COVERAGE = 0.9
# Maximum probability that any dependency found at one search level is a false positive.
SIGNIFICANCE_LEVEL = 0.01


@dataclass(frozen=True)
class Relation:
    """A lookup table of the ``attributes`` whose coarsest determinant is ``key``."""

    key: tuple[str, ...]
    attributes: tuple[str, ...]

    def table(self, name: str) -> str:
        return f"{name}_by_{'_and_'.join(self.key)}"


def exceptions_table_name(name: str) -> str:
    return f"{name}_exceptions"


def derive_design(df: DataFrame) -> list[Relation]:
    """Infer lookup tables from a table's data columns, ordering each after the tables that provide its key."""
    names = df.columns
    dependencies = _find_minimal_dependencies(df)
    # Assign each column to its lowest-cardinality determinant to eliminate transitive dependencies.
    determinants: dict[int, ColumnIndices] = {}
    for key, col_idx in sorted(
        dependencies, key=lambda fd: (dependencies[fd], len(fd[0]), fd)
    ):
        # When columns determine each other, such as a code and its name, treat the first as canonical.
        is_alias = any(
            (key, prev_idx) in dependencies and ((prev_idx,), *key) in dependencies
            for prev_idx in range(key[0])
        )
        if (
            col_idx not in determinants
            and not is_alias
            and col_idx not in _key_lineage(key, determinants)
        ):
            determinants[col_idx] = key
    rank = {
        col_idx: i
        for i, col_idx in enumerate(TopologicalSorter(determinants).static_order())
    }
    return [
        Relation(
            tuple(names[i] for i in key),
            tuple(names[i] for i in sorted(determinants) if determinants[i] == key),
        )
        for key in sorted(
            set(determinants.values()), key=lambda key: (max(map(rank.get, key)), key)
        )
    ]


def decompose(
    df: DataFrame, target: Store, name: str, record_id: str, design: Sequence[Relation]
) -> None:
    """Write the lookup tables, the base table ``name`` with the remaining columns, and the exceptions table."""
    lookup_cols = _lookup_attributes(design)
    with target.transaction() as txn:
        tables = {
            relation.table(name): _most_frequent_values(df, relation)
            for relation in design
        }
        tables[name] = df.drop(*lookup_cols)
        map_concurrently(
            target.spark, lambda table: txn.replace(table, tables[table]), tables
        )
        row_values = F.struct(record_id, *map(quoted, lookup_cols))
        joined_df = _join_lookup_tables(
            df.withColumn("_own", row_values).drop(*lookup_cols), txn, name, design
        )
        txn.replace(
            exceptions_table_name(name),
            joined_df.where(F.col("_own") != row_values).select("_own.*"),
        )


def recompose(
    snapshot: Snapshot, name: str, record_id: str, design: Sequence[Relation]
) -> DataFrame:
    """Reconstruct the exact records passed to :func:`decompose`."""
    exceptions_df = snapshot.read(exceptions_table_name(name)).select(
        record_id, F.struct("*").alias("_own")
    )
    joined_df = _join_lookup_tables(snapshot.read(name), snapshot, name, design).join(
        exceptions_df, record_id, "left"
    )
    overrides = F.col("_own")
    restored_cols = {
        attr: F.when(overrides.isNull(), column(attr)).otherwise(overrides[attr])
        for attr in _lookup_attributes(design)
    }
    return joined_df.withColumns(restored_cols).drop("_own")


def describe_design(
    snapshot: Snapshot, name: str, record_id: str, design: Sequence[Relation]
) -> DataFrame:
    """Return one row per stored column with its ``role``, the table it ``refers_to``, and its own table's ``n_rows``."""
    table_by_key = {(record_id,): name} | {
        relation.key: relation.table(name) for relation in design
    }
    key_by_table = {table: key for key, table in table_by_key.items()} | {
        exceptions_table_name(name): (record_id,)
    }
    rows = []
    for table, key in key_by_table.items():
        columns = snapshot.tables[table].columns
        foreign_keys = [
            fk
            for fk in sorted(table_by_key, key=len)
            if table_by_key[fk] != table and columns.keys() >= set(fk)
        ]
        for position, field in enumerate(columns, start=1):
            role = "key" if field in key else "attribute"
            refers_to = next(
                (table_by_key[fk] for fk in foreign_keys if field in fk), None
            )
            rows.append(
                (table, position, field, role, refers_to, snapshot.count(table))
            )
    schema = "table_name string, column_no int, column_name string, role string, refers_to string, n_rows bigint"
    return literal_frame(snapshot.spark, rows, schema)


def _find_minimal_dependencies(df: DataFrame) -> dict[tuple[ColumnIndices, int], int]:
    """Map each minimal dependency, as (determinant, dependent column index), to the determinant's distinct count."""
    names, encoded = df.columns, dictionary_encode(df)
    pairs, profile = run_concurrently(
        df.sparkSession,
        lambda: functional_dependencies(df, encoded).collect(),
        profile_columns(df).collect,
    )
    column_profiles = sorted(profile, key=lambda row: names.index(row.column_name))
    dependencies, undetermined = {}, {}
    for pair in pairs:
        key, col_idx = (names.index(pair.determinant),), names.index(pair.dependent)
        max_exceptions = _allowed_exceptions(
            pair.n_records, pair.n_values, column_profiles[col_idx], len(pairs)
        )
        if pair.n_exceptions <= max_exceptions:
            dependencies[key, col_idx] = pair.n_values
        elif max_exceptions >= 0:
            undetermined.setdefault(key, set()).add(col_idx)

    while candidates := _extend_determinants(undetermined, dependencies):
        stats, n_tests = compute_determinant_stats(encoded, candidates), sum(
            map(len, candidates.values())
        )
        limits = {
            (key, col_idx): _allowed_exceptions(
                key_stats.n_records,
                key_stats.n_values,
                column_profiles[col_idx],
                n_tests,
            )
            for key, key_stats in stats.items()
            for col_idx in candidates[key]
        }
        viable_pairs = [
            (key, col_idx)
            for key, col_idx in limits
            if stats[key].least_exceptions[col_idx] <= limits[key, col_idx]
        ]
        consistent_counts = count_consistent_duplicates(encoded, viable_pairs)
        undetermined = {}
        for (key, col_idx), max_exceptions in limits.items():
            if (
                stats[key].n_records
                - stats[key].n_values
                - consistent_counts[key, col_idx]
                <= max_exceptions
            ):
                dependencies[key, col_idx] = stats[key].n_values
            elif max_exceptions >= 0:
                undetermined.setdefault(key, set()).add(col_idx)
    return dependencies


def _extend_determinants(
    undetermined: Mapping[ColumnIndices, set[int]], dependencies: Mapping
) -> dict[ColumnIndices, set[int]]:
    """Generate candidate determinants with one more column, each mapped to its possible dependent columns."""
    candidates = {}
    for first, second in itertools.combinations(sorted(undetermined), 2):
        key = (*first, second[-1])
        if first[:-1] != second[:-1] or any(
            {*determinant, col_idx} <= set(key) for determinant, col_idx in dependencies
        ):
            continue
        subsets = itertools.combinations(key, len(first))
        if dependents := set.intersection(
            *(undetermined.get(subset, set()) for subset in subsets)
        ):
            candidates[key] = dependents
    return candidates


def _allowed_exceptions(
    n_records: int, n_values: int, dependent: Row, n_tests: int
) -> float:
    """Return the maximum exceptions allowed for a dependency, or -1 if it would not qualify even with none."""
    n_repeats = n_records - n_values
    if n_repeats < MIN_REPEAT_RATIO * n_records or dependent.n_distinct < 2:
        return -1
    chance_mismatch_rate = (
        1 - max(dependent.top_count, dependent.n_null) / dependent.n_rows
    )
    is_covered = n_records >= MIN_COVERAGE * (dependent.n_rows - dependent.n_null)
    if (
        not is_covered
        or n_tests * (1 - chance_mismatch_rate) ** n_repeats > SIGNIFICANCE_LEVEL
    ):
        return -1
    return n_repeats * min(
        MAX_EXCEPTION_RATE, MAX_RATIO_TO_CHANCE * chance_mismatch_rate
    )


def _key_lineage(
    key: ColumnIndices, determinants: Mapping[int, ColumnIndices]
) -> set[int]:
    """Return the key columns and all their direct and transitive determinants."""
    return set(key).union(
        *(
            _key_lineage(determinants[col_idx], determinants)
            for col_idx in key
            if col_idx in determinants
        )
    )


def _lookup_attributes(design: Sequence[Relation]) -> list[str]:
    return [name for relation in design for name in relation.attributes]


def _most_frequent_values(df: DataFrame, relation: Relation) -> DataFrame:
    key = list(map(quoted, relation.key))
    grouped = df.dropna(subset=key).groupBy(
        *key, F.struct(*map(quoted, relation.attributes)).alias("_values")
    )
    mode_expr = most_frequent(F.col("_values"), F.col("_n")).alias("_usual")
    return (
        grouped.agg(F.count("*").alias("_n"))
        .groupBy(*key)
        .agg(mode_expr)
        .select(*key, "_usual.*")
    )


def _join_lookup_tables(
    df: DataFrame, snapshot: Snapshot, name: str, design: Sequence[Relation]
) -> DataFrame:
    for relation in design:
        df = lookup_join(df, snapshot.read(relation.table(name)), relation.key)
    return df
