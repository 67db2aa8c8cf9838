"""Deduplicate rows by key and detect duplicate keys.

All aggregations combine on the map side, so even a hot key with a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import quoted
from rehouse.operators.joins import has_hot_key, lookup_join
from rehouse.storage.scratch import materialize


def keep_first(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``, preserving any null values in it."""
    return _deduplicate(rows, key, order, "min_by")


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, preserving any null values in it."""
    return _deduplicate(rows, key, order, "max_by")


def get_latest_rows(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row for each non-null key, so that ``key`` is a valid primary key."""
    return keep_last(rows.where(f"{quoted(key)} IS NOT NULL"), [key], order)


def thin_hot_keys(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate hot keys, keeping the last row of each. All other rows pass through without a shuffle."""
    is_hot = has_hot_key(rows, key)
    return rows.where(~is_hot).union(keep_last(rows.where(is_hot), key, order))


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count, ``n_rows``. Null is treated as a regular value."""
    return (
        rows.groupBy(*map(quoted, key))
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )


def classify_duplicates(rows: DataFrame, key: str, record_col: str) -> DataFrame:
    """Summarize a staging table's duplicate keys to distinguish harmless reloads from conflicting versions.

    ``n_records`` counts a key's distinct ``record_col`` values, which range from ``first_record`` to
    ``last_record``. ``n_variants`` counts the distinct combinations of all other columns.
    """
    variants_df = rows.groupBy(
        *(quoted(name) for name in rows.columns if name != record_col)
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(record_col).alias("n_records"),
        F.min(record_col).alias("first_record"),
        F.max(record_col).alias("last_record"),
    )
    return (
        variants_df.groupBy(F.col(key).alias("key_value"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_variants"),
            F.min("first_record").alias("first_record"),
            F.max("last_record").alias("last_record"),
        )
        .where("n_rows > 1")
    )


def find_primary_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain nulls or are duplicated, with ``n_rows``, distinct ``n_variants`` and the ``problem``.

    Violations are detected from the key columns alone. If there are few, only the violating rows are shuffled in full.
    """
    has_null_sql = " OR ".join(f"{quoted(name)} IS NULL" for name in key)
    hashed_df = rows.selectExpr("*", f"xxhash64({', '.join(map(quoted, key))}) AS _key")
    flagged_keys_df = hashed_df.groupBy("_key").agg(
        F.expr(f"count(*) > 1 OR any({has_null_sql}) AS offends")
    )
    return (
        lookup_join(
            hashed_df,
            materialize(flagged_keys_df.where("offends").select("_key")),
            "_key",
            "left_semi",
        )
        .groupBy(*map(quoted, rows.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*map(quoted, key))
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .where(f"n_rows > 1 OR {has_null_sql}")
        .selectExpr("*", f"IF({has_null_sql}, 'null_key', 'duplicate') AS problem")
    )


def _deduplicate(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_name: str
) -> DataFrame:
    non_key_cols_sql = ", ".join(
        quoted(name) for name in rows.columns if name not in key
    )
    selected_row = F.expr(
        f"{agg_name}(struct({non_key_cols_sql}), struct({', '.join(map(quoted, order))})) AS _row"
    )
    output_cols = [
        quoted(name) if name in key else f"_row.{quoted(name)}" for name in rows.columns
    ]
    return rows.groupBy(*map(quoted, key)).agg(selected_row).selectExpr(*output_cols)
