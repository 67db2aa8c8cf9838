"""Tests that every built-in job expressible in SQL returns exactly the same rows as its reference query."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import Row

from rehouse.queries import get_jobs, sql

# For jobs that assign surrogate ids: the natural key columns for each id.
SURROGATE_IDS = {
    "normalize_customers": {"city_id": ["city_name"]},
    "stream_normalize_customers": {"city_id": ["city_name"]},
    "normalize_employees_ignoring_case": {"dept_id": ["dept_name"]},
    "normalize_flat_shipments": {
        "place_id": ["postcode", "city", "province"],
        "province_id": ["province"],
        "carrier_id": ["carrier", "carrier_nm"],
    },
}

# For jobs that return full dimension tables: the id column and the columns that identify each table.
DENSE_IDS = {
    "extract_dimensions": ("member_id", ["dimension"]),
    "extract_redundant_columns": ("member_id", ["table_name", "column_name"]),
    "extend_city_dimension": ("city_id", []),
}

# Columns validated by executing their contents instead of comparing text.
FREE_TEXT_COLUMNS = {"export_normalized_schema": ["definition"]}


def test_cities_from_earlier_batches_have_lower_ids(spark, sample_dir):
    batches = [
        row.first_batch
        for row in get_jobs()["extend_city_dimension"](spark, sample_dir)
        .sort("city_id")
        .collect()
    ]
    assert batches == sorted(batches) and len(set(batches)) > 1


def assert_one_id_per_member(
    rows: list[Row], id_column: str, natural_key_columns: list[str]
) -> None:
    pairs = {
        (row[id_column], tuple(row[column] for column in natural_key_columns))
        for row in rows
    }
    assert (
        len(pairs)
        == len({id_ for id_, _ in pairs})
        == len({member for _, member in pairs})
    )
    assert all(
        id_ is None if set(member) == {None} else id_ > 0 for id_, member in pairs
    )


def assert_dense_ids(rows: list[Row], id_column: str, table_columns: list[str]) -> None:
    ids_by_table = defaultdict(list)
    for row in rows:
        ids_by_table[tuple(row[column] for column in table_columns)].append(
            row[id_column]
        )
    assert all(
        sorted(ids) == list(range(1, len(ids) + 1)) for ids in ids_by_table.values()
    )
