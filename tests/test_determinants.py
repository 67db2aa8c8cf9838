"""Tests that functional dependency counts are exact under any partitioning, without a shuffle per dependency."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from rehouse.operators import determinants, value_blocks
from rehouse.operators.determinants import functional_dependencies
from rehouse.plans.third_normal_form import Relation, derive_design
from tests.helpers import assert_rows_equal, measure_shuffle_bytes


def brute_force_dependency_stats(
    rows: list, key: tuple[int, ...], dependent_idx: int
) -> tuple[int, int, int]:
    """Return a dependency's record count, distinct determinant value count and violation count."""
    groups = defaultdict(Counter)
    for row in rows:
        if None not in (value := tuple(row[idx] for idx in key)):
            groups[value][row[dependent_idx]] += 1
    n_records = sum(group.total() for group in groups.values())
    return (
        n_records,
        len(groups),
        n_records - sum(max(group.values()) for group in groups.values()),
    )


def make_independent_columns_df(spark, n_rows: int, n_columns: int, n_values: int):
    columns = (
        f"pmod(hash(id, {col_idx}), {n_values}) AS c{col_idx}"
        for col_idx in range(n_columns)
    )
    return spark.range(0, n_rows, 1, 4).selectExpr(*columns)


@pytest.mark.parametrize("sorted_bits", [63, 24])
def test_counts_are_exact_with_common_rare_and_null_values_in_many_blocks(
    spark, monkeypatch, sorted_bits
):
    monkeypatch.setattr(value_blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(determinants, "SORTED_BITS", sorted_bits)
    monkeypatch.setattr(determinants, "MARKS_PER_WORD", 4)
    ids_df = spark.range(0, 4000, 1, 3).selectExpr("IF(id % 3 = 0, 1, id % 3500) AS id")
    df = ids_df.selectExpr(
        "nullif(pmod(hash(id, 0), 4), 0) AS few",
        "IF(id % 2 = 0, 7, nullif(pmod(hash(id, 1), 300), 5)) AS skewed",
        "IF(id % 50 = 0, '', 'é' || skewed % 70) AS follower",
        "id",
        "CAST(NULL AS string) AS nothing",
        "hash(id, 2) > 0 AS flag",
    )
    rows = df.collect()
    encoded = value_blocks.dictionary_encode(df)
    col_indices = range(len(df.columns))
    assert encoded.blocks.where(f"anchor >= 0 AND n_rows > {len(rows) // 4}").isEmpty()
    keys = [
        key
        for size in (1, 2, 3, 4)
        for key in itertools.combinations(col_indices, size)
    ]
    stats_by_key = determinants.compute_determinant_stats(
        encoded, dict.fromkeys(keys, col_indices)
    )
    consistent_counts = determinants.count_consistent_duplicates(
        encoded, list(itertools.product(keys, col_indices))
    )
    assert set(stats_by_key) == {key for key in keys if 4 not in key}
    for (key, stats), col_idx in itertools.product(stats_by_key.items(), col_indices):
        n_violations = (
            stats.n_records - stats.n_values - consistent_counts[key, col_idx]
        )
        assert (
            stats.n_records,
            stats.n_values,
            n_violations,
        ) == brute_force_dependency_stats(rows, key, col_idx)
        assert stats.least_exceptions[col_idx] <= n_violations


def test_rows_are_not_shuffled_per_candidate_determinant(spark):
    df = make_independent_columns_df(spark, 10_000, 8, 150)
    assert 0 < measure_shuffle_bytes(spark, lambda: derive_design(df)) < 300 * 10_000


def test_rows_are_not_shuffled_per_column_pair(spark):
    df = make_independent_columns_df(spark, 5_000, 20, 1000)
    actual = []
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: actual.extend(functional_dependencies(df).collect())
        )
        < 1000 * 5_000
    )
    rows = df.collect()
    pairs = itertools.permutations(range(20), 2)
    assert_rows_equal(
        actual,
        [
            (
                f"c{lhs}",
                f"c{rhs}",
                *brute_force_dependency_stats(rows, (lhs,), rhs),
                False,
            )
            for lhs, rhs in pairs
        ],
    )


def test_long_strings_are_not_shuffled_per_column(spark):
    n_rows, n_chars = 4_000, 1024
    # Synthetic remarks that compress poorly and are unique per row.
    remark_expr = " || ".join(
        f"sha2(id || '/{part}', 512)" for part in range(n_chars // 128)
    )
    code_exprs = [
        f"pmod(hash(id, {col_idx}), 500) AS c{col_idx}" for col_idx in range(8)
    ]
    df = spark.range(0, n_rows, 1, 4).selectExpr(
        *code_exprs, "c0 % 9 AS region", f"{remark_expr} AS remark"
    )
    design = []
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: design.extend(derive_design(df)))
        < 3 * n_chars * n_rows
    )
    assert design == [Relation(("c0",), ("region",))]


def test_duplicate_values_are_grouped_across_partitions(spark):
    df = spark.range(0, 1200, 1, 4).selectExpr(
        "id % 300 AS spread", "id % 1000 AS some", "id div 2 AS near", "id"
    )
    rows = df.collect()
    columns = df.columns
    expected = []
    for lhs, rhs in itertools.permutations(range(len(columns)), 2):
        expected.append(
            (
                columns[lhs],
                columns[rhs],
                *brute_force_dependency_stats(rows, (lhs,), rhs),
            )
        )
    assert_rows_equal(functional_dependencies(df).drop("holds"), expected)
