"""Key-based write operations on stored tables.

Keyed tables are range-partitioned, and a write rewrites only the affected ranges, so a batch of recent keys leaves most
of a large table untouched. Rows in the affected ranges are read once, shuffled once and written once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rehouse.functions.sql_text import column, quoted
from rehouse.operators.constraints import Field
from rehouse.operators.dimensions import Dimension
from rehouse.operators.entities import Entity
from rehouse.operators.joins import lookup_join
from rehouse.operators.keys import keep_last, thin_hot_keys
from rehouse.operators.unique_insertion import with_insertion_outcomes
from rehouse.session import run_concurrently
from rehouse.storage.key_ranges import PARTITION_COLUMNS, RewritePlan, is_partitioned_by
from rehouse.storage.scratch import materialize
from rehouse.storage.store import Transaction


def rejects_table_name(name: str) -> str:
    """Return the name of the table that stores rows rejected from ``name``."""
    return f"{name}/rejects"


def replace_with_rejects(
    txn: Transaction,
    name: str,
    df: DataFrame,
    is_accepted: Column,
    findings: Sequence[str],
) -> None:
    """Overwrite a table with the accepted rows and its rejects table with the rest, which keep the ``findings`` columns."""
    txn.drop(name)
    txn.drop(rejects_table_name(name))
    txn.append_split(
        df.withColumn("_is_accepted", is_accepted),
        "_is_accepted",
        name,
        rejects_table_name(name),
        findings,
    )


def upsert(
    txn: Transaction,
    name: str,
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str] = (),
) -> None:
    """Insert or replace whole rows by key. ``df`` must have one row per key and no null keys.

    If ``order`` is given, an existing row is kept when it sorts after the incoming row on those columns.
    """
    df = materialize(df)
    merge(
        txn,
        name,
        df,
        df.select(*map(quoted, key_cols)),
        [column(field) for field in order],
    )


def merge(
    txn: Transaction,
    name: str,
    df: DataFrame,
    keys_df: DataFrame,
    rank_by: Sequence[Column] = (),
    last_by: Sequence[str] = (),
) -> None:
    """Merge ``df`` into a table, keeping the row with the highest ``rank_by`` per key. Incoming rows win ties.

    ``keys_df`` holds the key columns of ``df``, may contain duplicates, and should be cheap to read. The table is
    created if missing, and columns are added or widened as needed.

    With ``last_by``, ``df`` may have multiple rows per key, and only the last by those columns is used. Deduplication
    shares the shuffle that partitions the output; in this case ``df`` should also be cheap to read.
    """
    txn.create(name, {})
    txn.widen(name, dict(df.dtypes))
    if last_by:
        # Discarded duplicates must not consume auto-increment values.
        df = (keep_last if txn.tables[name].generated else thin_hot_keys)(
            df, keys_df.columns, last_by
        )
    df = txn.with_generated(name, df)
    table = txn.tables[name]
    incoming_df = df.selectExpr(
        *table.projection(df.columns, table.defaults), "true AS _is_new"
    )

    def merge_rows(existing_df: DataFrame, plan: RewritePlan) -> DataFrame:
        if not plan.stale and not last_by:
            return plan.dealt(incoming_df.drop("_is_new"))
        combined_df = plan.dealt(
            existing_df.withColumn("_is_new", F.lit(False)).union(incoming_df)
        )
        key_window = Window.partitionBy(
            *PARTITION_COLUMNS, *map(column, keys_df.columns)
        )
        rank_window = key_window.orderBy(
            *(
                expr.desc()
                for expr in (*rank_by, F.col("_is_new"), *map(column, last_by))
            )
        )
        return (
            combined_df.withColumn("_rank", F.row_number().over(rank_window))
            .where("_rank = 1")
            .drop("_is_new", "_rank")
        )

    txn.rewrite(name, keys_df, merge_rows)


def delete(txn: Transaction, name: str, keys_df: DataFrame) -> DataFrame:
    """Delete and return the rows that match ``keys_df`` on all its columns."""
    original_df = txn.read(name)
    if is_partitioned_by(txn.tables[name], keys_df.columns):
        # Rows with the same key are written to the same partition anyway, so salting would not reduce skew.
        txn.rewrite(
            name,
            keys_df,
            lambda existing_df, plan: plan.dealt(
                existing_df.join(keys_df, keys_df.columns, "left_anti")
            ),
        )
        return original_df.join(keys_df, keys_df.columns, "left_semi")
    txn.refill(name, lookup_join(original_df, keys_df, keys_df.columns, "left_anti"))
    return lookup_join(original_df, keys_df, keys_df.columns, "left_semi")


def append_with_defaults(
    txn: Transaction, name: str, df: DataFrame, defaults: Mapping[str, Column]
) -> int:
    """Append rows, filling nulls in the given columns with defaults such as the run timestamp."""
    filled_cols = {
        field: F.coalesce(column(field), default) for field, default in defaults.items()
    }
    return txn.append(name, df.withColumns(filled_cols))


def insert_ignore(
    txn: Transaction, entity: Entity, batch_df: DataFrame, order: str
) -> None:
    """Insert the first valid row for each new key. Append all other rows to the rejects table with a reason."""
    txn.create(entity.name, entity.columns | {order: "bigint"})
    validated_df = entity.validate(
        batch_df, {fk.parent: txn.read(fk.parent) for fk in entity.foreign_keys}
    )
    if txn.count(entity.name):
        existing_keys_df = txn.read(entity.name).selectExpr(
            entity.key, "'already_stored' AS _taken"
        )
        validated_df = lookup_join(
            validated_df, existing_keys_df, entity.key, like=batch_df
        )
        validated_df = materialize(
            validated_df.withColumn("reason", F.coalesce("reason", "_taken")).drop(
                "_taken"
            )
        )
    accepted_df, rejected_df = entity.split(validated_df, order)
    run_concurrently(
        txn.spark,
        lambda: txn.append(entity.name, accepted_df),
        lambda: txn.append(rejects_table_name(entity.name), rejected_df),
    )


def load_with_constraints(
    txn: Transaction, name: str, df: DataFrame, order: str, fields: Sequence[Field]
) -> None:
    """Overwrite a table with the rows that row-by-row insertion would accept, and its rejects table with the rest."""
    outcomes_df = with_insertion_outcomes(df, order, fields)
    replace_with_rejects(
        txn,
        name,
        outcomes_df,
        F.col("outcome") == "inserted",
        ["outcome", "blocked_by"],
    )


def extend_dimension(
    txn: Transaction, dimension: Dimension, df: DataFrame, **audit_cols: Column
) -> None:
    """Append new members from ``df`` to a dimension table, adding ``audit_cols``. Existing IDs never change."""
    txn.create(
        dimension.name, {dimension.id_column: "bigint", dimension.name_column: "string"}
    )
    new_members_df = dimension.additions(
        df, txn.read(dimension.name), last_id=txn.count(dimension.name)
    )
    txn.append(dimension.name, new_members_df.withColumns(audit_cols))
