"""Simulate row-by-row inserts into a table with multiple unique constraints.

With one unique column, the first row per value is inserted. With several, a rejected row does not block later
rows, so an outcome can depend on an arbitrarily long chain of earlier rows.

Joins resolve nearly all rows: a row holding the first occurrence of each of its values is inserted, and any row
that conflicts with it is rejected. The remaining rows lie deeper in dependency chains. They are grouped into
connected components, and each task processes a block of whole components sequentially. Only components too large
for one block are split, in insertion order; rows that depend on an earlier block are deferred to the next pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.conditions import any_of
from rehouse.operators.clusters import with_clusters
from rehouse.operators.constraints import Field, row_violation_conditions
from rehouse.operators.frames import union_all
from rehouse.operators.joins import lookup_join
from rehouse.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ROWS_PER_BLOCK = 250_000
MIN_BLOCKS = 4


def with_insertion_outcomes(
    df: DataFrame,
    order_col: str,
    fields: Sequence[Field],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add each row's ``outcome`` (inserted, conflict or invalid) and, for a conflict, the row it is ``blocked_by``.

    ``order_col`` is a unique integer column giving the insertion order into an initially empty table.
    """
    unique_cols = [field.name for field in fields if field.unique]
    flagged_df = df.withColumn(
        "_is_invalid",
        any_of(row_violation_conditions(df, fields).values()).eqNullSafe(True),
    )
    valid_df = flagged_df.where("NOT _is_invalid").select(
        F.col(order_col).cast("bigint").alias("_turn"), *unique_cols
    )
    inserted_df = _resolve_inserted_rows(valid_df, unique_cols, rows_per_block)

    for name in unique_cols:
        flagged_df = lookup_join(
            flagged_df,
            inserted_df.selectExpr(name, f"_turn AS _holder_{name}"),
            name,
            like=df,
        )
    earliest_order = F.array_min(
        F.array(order_col, *(f"_holder_{name}" for name in unique_cols))
    )
    blocked_by = F.when(
        ~F.col("_is_invalid") & (earliest_order < F.col(order_col)), earliest_order
    )
    outcome = (
        F.when(F.col("_is_invalid"), "invalid")
        .when(blocked_by.isNull(), "inserted")
        .otherwise("conflict")
    )
    return flagged_df.select(
        *df.columns, outcome.alias("outcome"), blocked_by.alias("blocked_by")
    )


def _resolve_inserted_rows(
    valid_df: DataFrame, unique_cols: Sequence[str], rows_per_block: int
) -> DataFrame:
    flagged_df = materialize(_with_dependency_flag(valid_df, unique_cols, "_turn"))
    inserted_dfs = [flagged_df.where("NOT _waits").drop("_waits")]
    pending_df, n_pending = _filter_pending_rows(
        flagged_df.where("_waits").drop("_waits"), inserted_dfs[-1], unique_cols
    )
    if n_pending:
        pending_df = materialize(
            with_clusters(pending_df, "_turn", [F.col(name) for name in unique_cols])
        )
    while n_pending:
        blocks_df = _assign_blocks(pending_df, unique_cols, n_pending, rows_per_block)
        schema = blocks_df.withColumn(
            "_is_inserted", F.lit(None).cast("boolean")
        ).schema
        simulated_df, metrics = materialize_with_metrics(
            blocks_df.groupBy("_block").applyInArrow(
                lambda block: _simulate_block_inserts(block, unique_cols), schema
            ),
            waiting=F.count_if(~F.col("_is_inserted")),
        )
        inserted_dfs.append(simulated_df.where("_is_inserted").select(valid_df.columns))
        if not metrics["waiting"]:
            break
        deferred_df = simulated_df.where("NOT _is_inserted").select(pending_df.columns)
        pending_df, n_pending = _filter_pending_rows(
            deferred_df, inserted_dfs[-1], unique_cols
        )
    return union_all(inserted_dfs)


def _assign_blocks(
    df: DataFrame, unique_cols: Sequence[str], n_rows: int, rows_per_block: int
) -> DataFrame:
    """Assign each row a ``_block`` and set ``_waits`` if it shares a key value with a row in an earlier block."""
    oversized_df = materialize(
        df.groupBy("cluster").count().where(F.col("count") > rows_per_block)
    )
    range_keys = F.col("cluster"), F.when(F.col("count").isNotNull(), F.col("_turn"))
    n_blocks = max(math.ceil(n_rows / rows_per_block), MIN_BLOCKS)
    partitioned_df = (
        lookup_join(df, oversized_df, "cluster")
        .repartitionByRange(n_blocks, *range_keys)
        .drop("count")
    )
    return _with_dependency_flag(
        materialize(partitioned_df.withColumn("_block", F.spark_partition_id())),
        unique_cols,
        "_block",
    )


def _with_dependency_flag(
    df: DataFrame, unique_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add a ``_waits`` flag, true for rows that share a key value with a row that has a lower ``order_col``."""
    flagged_df = df
    for name in unique_cols:
        ranges_df = df.groupBy(name).agg(
            F.min(order_col).alias(f"_first_{name}"), F.max(order_col).alias("_last")
        )
        flagged_df = lookup_join(
            flagged_df,
            ranges_df.where(f"_first_{name} < _last").drop("_last"),
            name,
            like=df,
        )
    has_dependency = any_of(
        F.col(f"_first_{name}") < F.col(order_col) for name in unique_cols
    )
    return flagged_df.select(
        *df.columns, has_dependency.eqNullSafe(True).alias("_waits")
    )


def _filter_pending_rows(
    pending_df: DataFrame, inserted_df: DataFrame, unique_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the pending rows that do not conflict with an inserted row, and their count."""
    remaining_df = pending_df
    for name in unique_cols:
        remaining_df = lookup_join(
            remaining_df, inserted_df.select(name), name, "left_anti", like=pending_df
        )
    return materialize_with_count(remaining_df)


def _simulate_block_inserts(block: pa.Table, unique_cols: Sequence[str]) -> pa.Table:
    """Simulate a block's inserts in order, dropping definite conflicts. ``_is_inserted`` is false for deferred rows."""
    block = block.sort_by("_turn")
    inserted_keys = set()
    pending_keys = set()
    outcomes = []
    for has_dependency, *values in zip(
        *(block[name].to_pylist() for name in ("_waits", *unique_cols))
    ):
        row_keys = [key for key in enumerate(values) if key[1] is not None]
        if not inserted_keys.isdisjoint(row_keys):
            outcomes.append(None)
        elif has_dependency or not pending_keys.isdisjoint(row_keys):
            pending_keys.update(row_keys)
            outcomes.append(False)
        else:
            inserted_keys.update(row_keys)
            outcomes.append(True)
    is_inserted = pa.array(outcomes, pa.bool_())
    return block.append_column("_is_inserted", is_inserted).filter(
        is_inserted.is_valid()
    )
