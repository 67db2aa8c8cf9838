"""Entity tables of a normalized schema, with validation and deduplication of their staged rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rehouse.functions.conditions import any_of, first_matching_label
from rehouse.functions.sql_text import column, quoted
from rehouse.operators.constraints import Field
from rehouse.operators.dimensions import Dimension
from rehouse.operators.foreign_keys import ForeignKey
from rehouse.operators.joins import flag_matches, has_hot_key, lookup_join
from rehouse.operators.keys import keep_first
from rehouse.storage.scratch import materialize


@dataclass(frozen=True)
class Entity:
    """A table loaded from the staging table ``source``. Its first field is its primary key."""

    name: str
    source: str
    fields: tuple[Field, ...]
    dimensions: tuple[Dimension, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> dict[str, str]:
        """The Spark type of each field."""
        return {field.name: field.spark_type for field in self.fields}

    @property
    def link_columns(self) -> list[str]:
        """The stored foreign key columns, including dimension keys."""
        return [dimension.id_column for dimension in self.dimensions] + [
            fk.column for fk in self.foreign_keys
        ]

    def validate(
        self, df: DataFrame, parents: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Add ``reason``: the first validation rule a row fails, or null if it is valid. Values are never truncated.

        The reasons are null_key, null_name (another required field is null), too_long, overflow and orphan.
        ``parents`` holds the accepted rows of each table referenced by a foreign key.
        """
        flagged_df = df
        for fk in self.foreign_keys:
            parent_keys_df = parents[fk.parent].select(fk.parent_key)
            flagged_df = flag_matches(
                flagged_df, fk.column, parent_keys_df, f"_has_{fk.column}", like=df
            )
        reasons = {
            "null_key": F.col(self.key).isNull(),
            "null_name": any_of(
                field.is_missing() for field in self.fields[1:] if field.required
            ),
            "too_long": any_of(
                field.is_too_big(df)
                for field in self.fields
                if field.max_length is not None
            ),
            "overflow": any_of(
                field.is_too_big(df)
                for field in self.fields
                if field.max_length is None
            ),
            "orphan": any_of(
                F.isnotnull(fk.column) & ~F.col(f"_has_{fk.column}")
                for fk in self.foreign_keys
            ),
        }
        return flagged_df.select(
            *map(quoted, df.columns), first_matching_label(reasons).alias("reason")
        )

    def valid(
        self, df: DataFrame, parents: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        return self.validate(df, parents).where("reason IS NULL").drop("reason")

    def accepted(self, validated_df: DataFrame, order: str | None) -> DataFrame:
        """Return the first valid row per key, cast to the field types. Without ``order``, keys are assumed unique."""
        if order is None:
            return self._typed(validated_df)
        return keep_first(self._typed(validated_df, order), [self.key], [order])

    def skipped(self, validated_df: DataFrame, order: str | None) -> DataFrame:
        """Return each rejected record once, with its ``reason`` and row count (``n_skipped``).

        A valid record whose key is taken by an earlier one is a duplicate_key; exact duplicates of the retained
        record are a repeated_row. ``kept_<order>`` identifies the record retained for the key.
        """
        if order is None:
            return validated_df.where("reason IS NOT NULL").selectExpr(
                "*", "1L AS n_skipped"
            )
        return _get_skipped_records(
            lookup_join(
                validated_df, self._contested_keys(validated_df, order), self.key
            ),
            validated_df,
            order,
        )

    def split(
        self, validated_df: DataFrame, order: str | None, like: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the :meth:`accepted` and :meth:`skipped` rows from a single deduplication pass.

        Both results share one shuffle. ``like`` is a cheaper DataFrame with the same keys, used to detect
        hot keys.
        """
        if order is None:
            return self.accepted(validated_df, order), self.skipped(validated_df, order)
        annotated_df = self._judged(
            validated_df, order, validated_df if like is None else like
        )
        # All other columns are needed only for rejected rows.
        required_columns = {name.lower() for name in (*self.columns, order, "reason")}
        may_be_rejected = F.expr("reason IS NOT NULL OR _n_rivals IS NOT NULL")
        reject_only_columns = {
            name: F.when(may_be_rejected, column(name))
            for name in validated_df.columns
            if name.lower() not in required_columns
        }
        annotated_df = materialize(
            annotated_df.withColumns(reject_only_columns), dense=True
        )
        unique_df = self._typed(annotated_df.where("_n_rivals IS NULL"), order)
        deduplicated_df = self.accepted(
            annotated_df.where(f"_n_rivals IS NOT NULL AND {order} <=> kept_{order}"),
            order,
        )
        return unique_df.union(deduplicated_df), _get_skipped_records(
            annotated_df, validated_df, order
        )

    def control_totals(
        self, validated_df: DataFrame, order: str, period: str, measure: str
    ) -> DataFrame:
        """Count rows and sum ``measure`` per ``period`` and ``bucket`` (invalid, orphan, kept or duplicate).

        Duplicates are computed as valid minus kept, which avoids joining the deduplicated rows back to the input.
        """
        aggregates = F.count("*").alias("n_rows"), F.coalesce(
            F.sum(measure), F.lit(0)
        ).alias("total")
        bucket = F.when(F.isnull("reason"), "duplicate").when(
            F.col("reason") == "orphan", "orphan"
        )
        bucket = bucket.otherwise("invalid")
        input_totals_df = validated_df.groupBy(period, bucket.alias("bucket")).agg(
            *aggregates
        )
        valid_df = validated_df.where("reason IS NULL").select(
            self.key, order, period, measure
        )
        accepted_totals_df = (
            keep_first(valid_df, [self.key], [order]).groupBy(period).agg(*aggregates)
        )
        adjustments_df = accepted_totals_df.selectExpr(
            period, "stack(2, 'kept', n_rows, total, 'duplicate', -n_rows, -total)"
        )
        return (
            input_totals_df.union(adjustments_df)
            .groupBy(period, "bucket")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
            .where("n_rows > 0")
        )

    def _typed(self, validated_df: DataFrame, *extra_columns: str) -> DataFrame:
        cast_exprs = [
            f"CAST({field.name} AS {field.spark_type}) AS {field.name}"
            for field in self.fields
        ]
        return validated_df.where("reason IS NULL").selectExpr(
            *cast_exprs, *extra_columns
        )

    def _judged(
        self, validated_df: DataFrame, order: str, like: DataFrame
    ) -> DataFrame:
        """Add per-key aggregates to rows with duplicate keys. Hot keys use a broadcast join to avoid a skewed shuffle."""
        is_hot = has_hot_key(like, [self.key])
        key_window = Window.partitionBy(self.key)
        key_stats = {
            name: aggregate.over(key_window)
            for name, aggregate in _dedup_aggregates(order).items()
        }
        duplicate_key_stats = {
            name: F.when(F.col("_n_rivals") > 1, F.col(name)) for name in key_stats
        }
        non_hot_df = (
            validated_df.where(~is_hot)
            .withColumns(key_stats)
            .withColumns(duplicate_key_stats)
        )
        hot_df = validated_df.where(is_hot)
        return non_hot_df.unionByName(
            hot_df.join(
                F.broadcast(self._contested_keys(hot_df, order)), self.key, "left"
            )
        )

    def _contested_keys(self, validated_df: DataFrame, order: str) -> DataFrame:
        """Return the duplicate keys, each with the ``order`` value of its first valid row."""
        aggregates = (
            aggregate.alias(name)
            for name, aggregate in _dedup_aggregates(order).items()
        )
        return validated_df.groupBy(self.key).agg(*aggregates).where("_n_rivals > 1")


def _dedup_aggregates(order: str) -> dict[str, Column]:
    """Return the per-key aggregates: the ``order`` value of the first valid row, and the total row count."""
    return {
        f"kept_{order}": F.min(F.when(F.isnull("reason"), F.col(order))),
        "_n_rivals": F.count("*"),
    }


def _get_skipped_records(
    annotated_df: DataFrame, validated_df: DataFrame, order: str
) -> DataFrame:
    """Return the rejected records in ``annotated_df``, which is ``validated_df`` plus the duplicate key aggregates."""
    kept_order_column = f"kept_{order}"
    record_counts_df = (
        annotated_df.where(f"reason IS NOT NULL OR {kept_order_column} IS NOT NULL")
        .groupBy(*map(quoted, validated_df.columns), kept_order_column)
        .agg(F.count("*").alias("_copies"))
    )
    return record_counts_df.selectExpr(
        *map(quoted, validated_df.drop("reason").columns),
        f"coalesce(reason, IF({order} = {kept_order_column}, 'repeated_row', 'duplicate_key')) AS reason",
        kept_order_column,
        f"_copies - IF({order} <=> {kept_order_column}, 1, 0) AS n_skipped",
    ).where("n_skipped > 0")
