"""Window operations for groups that may be too large for a single task.

A standard window processes each group in one task. These operators instead range-partition the rows into evenly
sized slices, run the window within each slice, and use one summary row per slice to carry results across boundaries.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rehouse.functions.sql_text import quoted
from rehouse.session import shuffle_partitions
from rehouse.storage.scratch import materialize

NUMBERING_BUCKETS = 2048

Aggregate = Callable[[Column], Column]


def assign_row_ids(
    df: DataFrame, id_col: str, key_cols: Sequence[str] = (), after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive IDs starting at ``after`` + 1.

    If ``key_cols`` uniquely identify a row, IDs are assigned by their hash and are deterministic across clusters.
    Without ``key_cols``, IDs depend on each row's physical location in a scratch table.
    """
    row_key_sql = (
        ", ".join(map(quoted, key_cols)) or "_metadata.file_name, _metadata.row_index"
    )
    bucket_sql = (
        f"CAST(pmod(xxhash64({row_key_sql}), {NUMBERING_BUCKETS}) AS int) AS _slot"
    )
    bucketed_df = materialize(df).selectExpr(
        "*", bucket_sql, f"struct({row_key_sql}) AS _own"
    )
    bucket_sizes = dict(bucketed_df.groupBy("_slot").count().collect())
    offsets = list(
        itertools.accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(NUMBERING_BUCKETS)),
            initial=after,
        )
    )
    row_id_sql = f"from_json('{offsets}', 'array<bigint>')[_slot] + row_number() OVER (PARTITION BY _slot ORDER BY _own)"
    return bucketed_df.selectExpr(
        f"{row_id_sql} AS {quoted(id_col)}", *map(quoted, df.columns)
    )


def assign_ordered_row_ids(
    df: DataFrame, id_col: str, order_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive IDs starting at ``after`` + 1, ordered by the unique ``order_col``.

    Rows are range-partitioned, sorted and numbered with a single shuffle. The output comes in runs of consecutive IDs.
    """
    sorted_df = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sliced_df = materialize(sorted_df.withColumns(position_cols), dense=True)
    offset_by_slice = {}
    for slice_id, n_rows, first_row_id in sorted(
        sliced_df.groupBy("_slice").agg(F.count("*"), F.min("_row")).collect()
    ):
        offset_by_slice[slice_id], after = after + 1 - first_row_id, after + n_rows
    offsets = [
        offset_by_slice.get(slice_id, 0)
        for slice_id in range(max(offset_by_slice, default=0) + 1)
    ]
    row_id_sql = f"_row + from_json('{offsets}', 'array<bigint>')[_slice]"
    return sliced_df.selectExpr(
        f"{row_id_sql} AS {quoted(id_col)}", *map(quoted, df.columns)
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the group. ``order_col`` must be unique within a group."""
    sliced_df = _with_range_slice(df, group_cols, order_col)
    row_struct = F.struct(*df.columns)
    # Copy each slice's last row into the next slice so that lag() works across the boundary.
    boundary_df = (
        sliced_df.groupBy("_slice")
        .agg(F.max_by(row_struct, F.struct(*group_cols, order_col)).alias("last"))
        .selectExpr("last.*", "_slice + 1 AS _slice", "true AS _is_lent")
    )
    return (
        _repartition_by_slice(
            sliced_df.withColumn("_is_lent", F.lit(False)).unionByName(boundary_df)
        )
        .withColumn(
            "previous",
            F.lag(row_struct).over(
                Window.partitionBy("_slice", *group_cols).orderBy(order_col)
            ),
        )
        .where("NOT _is_lent")
        .drop("_slice", "_is_lent")
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_col`` per group. ``order_col`` must be unique per group."""
    return _with_running_aggregate(
        df.withColumn("running_total", F.col(value_col)),
        group_cols,
        order_col,
        "running_total",
        F.sum,
        F.sum,
    )


def forward_fill(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` within each group. ``order_col`` must be unique within a group."""

    def last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.col(order_col)))

    return _with_running_aggregate(
        df,
        group_cols,
        order_col,
        value_col,
        last_non_null,
        lambda value: F.last(value, ignorenulls=True),
    )


def exact_quantiles(
    counts_df: DataFrame, group_cols: Sequence[str], per_milles: Sequence[int]
) -> DataFrame:
    """Return each group's exact quantiles as the array ``bounds``.

    For each entry in ``per_milles``, the bound is the lowest value with at least that share of rows at or below it.
    ``counts_df`` has one row per group and distinct ``value``, with its count in ``n`` and the group's total in
    ``n_values``.
    """
    bounds_sql = ", ".join(
        f"min(IF(running_total * 1000 >= n_values * {per_mille}, value, NULL))"
        for per_mille in per_milles
    )
    return (
        with_running_total(counts_df, group_cols, "value", "n")
        .groupBy(*group_cols)
        .agg(F.expr(f"array({bounds_sql}) AS bounds"))
    )


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    slice_agg: Aggregate,
    running_agg: Aggregate,
) -> DataFrame:
    """Replace ``value_col`` with its ``running_agg``, seeding each slice from the ``slice_agg`` of earlier slices."""
    sliced_df = _with_range_slice(df, group_cols, order_col)
    value = F.col(value_col)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(slice_agg(value).alias(value_col))
        .select(
            *group_cols,
            "_slice",
            running_agg(value).over(preceding_window).alias(value_col),
            F.lit(True).alias("_is_carried"),
        )
        .where(value.isNotNull())
    )
    slice_window = Window.partitionBy("_slice", *group_cols).orderBy(
        F.desc("_is_carried"), order_col
    )
    return (
        _repartition_by_slice(
            sliced_df.unionByName(carryover_df, allowMissingColumns=True)
        )
        .withColumn(value_col, running_agg(value).over(slice_window))
        .where("_is_carried IS NULL")
        .drop("_slice", "_is_carried")
    )


def _with_range_slice(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition by group and order, adding the partition ID as ``_slice``. Only the last slice can be empty.

    Range boundaries come from sampling, so the result is materialized to give all consumers the same slices.
    """
    return materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    return sliced_df.repartitionById(
        shuffle_partitions(sliced_df.sparkSession), "_slice"
    )
