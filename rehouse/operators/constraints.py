"""Validate data against a target table's column types and constraints, which Parquet does not enforce."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehouse.functions.types import is_numeric_type, is_lossy_cast
from rehouse.operators.frames import explode_rows, union_all
from rehouse.operators.joins import lookup_join
from rehouse.operators.keys import find_duplicate_keys


@dataclass(frozen=True)
class Field:
    """A SQL column definition. ``check`` is a SQL predicate. Nulls violate neither ``check`` nor ``unique``."""

    name: str
    sql_type: str
    required: bool = False
    unique: bool = False
    check: str | None = None

    @property
    def max_length(self) -> int | None:
        varchar_match = re.fullmatch(r"VARCHAR\((\d+)\)", self.sql_type, re.IGNORECASE)
        return int(varchar_match[1]) if varchar_match else None

    @property
    def spark_type(self) -> str:
        return self.sql_type.lower() if self.max_length is None else "string"

    def is_missing(self) -> Column:
        return F.col(self.name).isNull() if self.required else F.lit(False)

    def is_too_big(self, df: DataFrame) -> Column:
        """Return a condition matching values that exceed the maximum length or cannot be cast without loss."""
        value = F.col(self.name)
        source_type = dict(df.dtypes)[self.name]
        if self.max_length is not None:
            return F.length(value.cast("string")) > self.max_length
        return (
            F.lit(False)
            if source_type == self.spark_type
            else is_lossy_cast(value, source_type, self.spark_type)
        )


def row_violation_conditions(
    df: DataFrame, fields: Sequence[Field]
) -> dict[str, Column]:
    """Return the violation condition for each row-level constraint, keyed by constraint name."""
    conditions = {}
    for field in fields:
        if field.required:
            conditions[f"{field.name}_not_null"] = field.is_missing()
        conditions[
            f"{field.name}_{'type' if field.max_length is None else 'length'}"
        ] = field.is_too_big(df)
        if field.check:
            conditions[f"{field.name}_check"] = ~F.expr(field.check)
    return conditions


def find_constraint_violations(
    df: DataFrame, id_column: str, fields: Sequence[Field]
) -> DataFrame:
    """Return one row per input row and violated ``constraint_name``.

    For unique constraints, ``n_sharing`` is the number of rows with the duplicated value.
    """
    violated_names = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in row_violation_conditions(df, fields).items()
            )
        )
    )
    violation_dfs = [
        df.select(
            id_column,
            F.explode(violated_names).alias("constraint_name"),
            F.lit(None).cast("bigint").alias("n_rows"),
        )
    ]
    for field in fields:
        if field.unique:
            non_null_df = df.select(id_column, field.name).dropna(subset=field.name)
            duplicates_df = lookup_join(
                non_null_df,
                find_duplicate_keys(non_null_df, [field.name]),
                field.name,
                "inner",
            )
            violation_dfs.append(
                duplicates_df.select(
                    id_column,
                    F.lit(f"{field.name}_unique").alias("constraint_name"),
                    "n_rows",
                )
            )
    return union_all(violation_dfs).withColumnRenamed("n_rows", "n_sharing")


def check_type_conformance(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute each field's oversized value count, NOT NULL violation count and required size in a single scan."""
    aggregates = [
        F.struct(
            F.count_if(field.is_too_big(df)).alias("n_too_big"),
            F.count_if(field.is_missing()).alias("n_null_refused"),
            _required_size(field.name, dict(df.dtypes)[field.name]).alias(
                "needed_size"
            ),
        ).alias(field.name)
        for field in fields
    ]
    field_rows = explode_rows(
        {
            "column_name": field.name,
            "target_type": field.sql_type,
            "found": F.col(field.name),
        }
        for field in fields
    )
    return (
        df.agg(*aggregates)
        .select(field_rows)
        .select("column_name", "target_type", "found.*")
    )


def _required_size(name: str, dtype: str) -> Column:
    """Return an aggregate for the maximum string length, or the maximum number of digits before the decimal point."""
    if dtype == "string":
        return F.max(F.length(name))
    if is_numeric_type(dtype):
        extremes = (F.min(name), F.max(name))
        return F.greatest(
            *(
                F.length(F.regexp_extract(value.cast("string"), r"\d+", 0))
                for value in extremes
            )
        )
    return F.lit(None).cast("int")
