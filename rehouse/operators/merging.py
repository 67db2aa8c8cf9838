"""Report the changes caused by merging rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.conditions import (
    all_matching_labels,
    any_of,
    first_matching_label,
)
from rehouse.operators.frames import explode_rows
from rehouse.operators.ordering import with_previous
from rehouse.storage.scratch import materialize


def classify_upserts(
    target_df: DataFrame, source_df: DataFrame, key_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Classify the effect an upsert would have on each key. Both inputs must have one row per key.

    ``effect`` is insert, keep, same or update. For an update, ``changed_columns`` lists the columns that differ
    and ``erases_value`` indicates whether any of them would be set to null.
    """
    old, new = F.col("old"), F.col("new")
    joined_df = target_df.select(key_col, F.struct(*value_cols).alias("old")).join(
        source_df.select(key_col, F.struct(*value_cols).alias("new")), key_col, "full"
    )
    is_matched = old.isNotNull() & new.isNotNull()
    change_conditions = {
        name: is_matched & ~old[name].eqNullSafe(new[name]) for name in value_cols
    }
    effect_conditions = {
        "insert": old.isNull(),
        "keep": new.isNull(),
        "update": old != new,
        "same": old == new,
    }
    return joined_df.select(
        key_col,
        first_matching_label(effect_conditions).alias("effect"),
        all_matching_labels(change_conditions).alias("changed_columns"),
        any_of(
            is_changed & new[name].isNull()
            for name, is_changed in change_conditions.items()
        ).alias("erases_value"),
    )


def find_overwritten_values(
    df: DataFrame, key_col: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record and column whose value differs from the previous record with the same key.

    ``order_col`` must be unique. Values are cast to strings; ``is_final`` flags the last change per key and column.
    """
    lagged_df = with_previous(
        df.select(key_col, order_col, *value_cols), [key_col], order_col
    ).where("previous IS NOT NULL")
    value_pairs = explode_rows(
        {
            "column_name": name,
            "old_value": F.col("previous")[name].cast("string"),
            "new_value": F.col(name).cast("string"),
        }
        for name in value_cols
    )
    changes_df = lagged_df.select(
        order_col,
        key_col,
        F.col("previous")[order_col].alias(f"old_{order_col}"),
        value_pairs,
    )
    changes_df = materialize(changes_df.where("NOT old_value <=> new_value"))
    last_changes_df = changes_df.groupBy(key_col, "column_name").agg(
        F.max(order_col).alias(order_col), F.lit(True).alias("is_final")
    )
    return changes_df.join(
        last_changes_df, [order_col, "column_name", key_col], "left"
    ).fillna({"is_final": False})
