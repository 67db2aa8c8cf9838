"""Split a wide, denormalized table based on a declared design or on its normalization score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rehouse.functions.conditions import any_of
from rehouse.functions.sql_text import column, quoted
from rehouse.operators.dimensions import Dimension, CompositeDimension
from rehouse.operators.frames import columns_of_type
from rehouse.operators.profiling import count_non_nulls
from rehouse.operators.scoring import measure
from rehouse.session import map_concurrently, run_concurrently
from rehouse.storage.scratch import materialize_with_count
from rehouse.storage.store import Snapshot, Store


def split_by_design(
    df: DataFrame,
    target: Store,
    table_name: str,
    dimensions: Sequence[CompositeDimension],
) -> None:
    """Write the dimension tables, innermost first, and a deduplicated fact table ``table_name`` referencing them."""
    fact_df = df
    with target.transaction() as txn:
        for dimension in dimensions:
            txn.replace(
                dimension.name,
                dimension.extract(
                    df if set(dimension.columns) <= set(df.columns) else fact_df
                ),
            )
            fact_df = dimension.link(fact_df, txn.read(dimension.name))
        txn.replace(table_name, fact_df.distinct())


def denormalize(
    snapshot: Snapshot, table_name: str, dimensions: Sequence[CompositeDimension]
) -> DataFrame:
    """Rebuild the flat table from the output of :func:`split_by_design`, retaining the surrogate keys."""
    df = snapshot.read(table_name)
    for dimension in reversed(dimensions):
        df = dimension.restore(df, snapshot.read(dimension.name))
    return df


def extract_redundant(df: DataFrame, target: Store, table_name: str) -> list[Dimension]:
    """Extract redundant string columns into dimension tables and write the rows with surrogate keys instead."""
    string_cols = columns_of_type(df, "string")
    redundant_cols = (
        measure(df.select(*map(quoted, string_cols))).redundant if string_cols else []
    )
    dimensions = [
        Dimension(f"{table_name}/{name}", name, f"{name}_member_id", "member_name")
        for name in redundant_cols
    ]
    with target.transaction() as txn:
        map_concurrently(
            target.spark, lambda dim: txn.replace(dim.name, dim.extract(df)), dimensions
        )
        fact_df = df
        for dimension in dimensions:
            fact_df = dimension.link(fact_df, txn.read(dimension.name), like=df)
        txn.replace(table_name, fact_df)
    return dimensions


def split_sparse(
    df: DataFrame, target: Store, id_col: str, main_table: str, side_table: str
) -> None:
    """Write columns that are null in more than half of the rows to ``side_table`` and the rest to ``main_table``.

    The side table contains only rows with at least one non-null sparse column.
    """
    df, n_rows = materialize_with_count(df)
    sparse_cols = [
        name
        for name, n_non_null in count_non_nulls(df).items()
        if 2 * n_non_null < n_rows
    ]
    has_sparse_value = any_of(column(name).isNotNull() for name in sparse_cols)
    with target.transaction() as txn:
        run_concurrently(
            target.spark,
            lambda: txn.replace(main_table, df.drop(*sparse_cols)),
            lambda: txn.replace(
                side_table,
                df.where(has_sparse_value).select(id_col, *map(quoted, sparse_cols)),
            ),
        )
