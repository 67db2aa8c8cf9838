"""Infer data quality rules from records that are assumed to be mostly valid."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.functions.sql_text import quoted
from rehouse.functions.types import MAX_DECIMAL_DIGITS, digits
from rehouse.operators.frames import (
    unpivot_columns,
    columns_of_type,
    literal_frame,
    union_with_label,
)
from rehouse.operators.ordering import exact_quantiles
from rehouse.operators.rules import Rule
from rehouse.session import run_concurrently
from rehouse.storage.scratch import materialize

# Thresholds in percent: the maximum missing rate of a required column, the tail excluded at each end of a range,
# the minimum frequency of an enum value, and the minimum share of values an enum must cover.
MAX_MISSING_PERCENT = 2
TAIL_PERCENT = 1
MIN_ENUM_VALUE_PERCENT = 1
MIN_ENUM_COVERAGE_PERCENT = 90

_COLUMN_KEY = ["table_name", "column_name"]


def learn_rules(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[Rule]:
    """Infer required rules for well-populated columns, ranges for decimals, and enums for strings with few common values.

    A single scan computes value counts for all columns. All other statistics are derived exactly from those counts.
    """
    value_counts_df = (
        union_with_label({name: _values(df) for name, df in tables.items()})
        .groupBy(*_COLUMN_KEY, "value")
        .count()
    )
    value_counts_df = materialize(value_counts_df.withColumnRenamed("count", "n"))
    column_stats = value_counts_df.groupBy(*_COLUMN_KEY).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(value != '', 0, n)) AS n_missing"),
        F.expr("sum(IF(value IS NULL, 0, n)) AS n_values"),
    )
    column_stats = column_stats.collect()
    column_types = {
        (name, col_name): dtype
        for name, df in tables.items()
        for col_name, dtype in df.dtypes
    }
    metadata_rows = [
        (*stats[:2], stats.n_values, column_types[stats[:2]]) for stats in column_stats
    ]
    metadata_df = literal_frame(
        spark,
        metadata_rows,
        "table_name string, column_name string, n_values bigint, type string",
    )
    values_df = value_counts_df.where("value IS NOT NULL").join(
        F.broadcast(metadata_df), _COLUMN_KEY
    )

    max_scale = max(
        (digits(dtype)[1] for dtype in column_types.values() if digits(dtype)),
        default=0,
    )
    range_rules, enum_rules = run_concurrently(
        spark,
        lambda: _learn_range_rules(values_df, max_scale),
        lambda: _learn_enum_rules(values_df),
    )
    required_rules = [
        Rule(*stats[:2], "required")
        for stats in column_stats
        if stats.n_missing * 100 <= MAX_MISSING_PERCENT * stats.n_rows
    ]
    rules = sorted(
        required_rules + range_rules + enum_rules,
        key=lambda rule: (rule.table_name, rule.column_name, rule.rule_type),
    )
    return [
        replace(
            rule,
            rule_id=rule_id,
            msg=f"{rule.column_name} breaks a learned {rule.rule_type} rule",
        )
        for rule_id, rule in enumerate(rules, start=1)
    ]


def _values(df: DataFrame) -> DataFrame:
    """Unpivot a table to one row per cell. Columns ineligible for range or enum rules are reduced to a non-null marker."""
    eligible_cols = columns_of_type(df, "string", "decimal")
    select_exprs = [
        (
            quoted(name)
            if name in eligible_cols
            else f"nvl2({quoted(name)}, 'filled', NULL) AS {quoted(name)}"
        )
        for name in df.columns
    ]
    return unpivot_columns(df.selectExpr(*select_exprs), df.columns)


def _learn_range_rules(values_df: DataFrame, scale: int) -> list[Rule]:
    decimal_value = F.col("value").try_cast(f"decimal({MAX_DECIMAL_DIGITS}, {scale})")
    decimals_df = values_df.where("startswith(type, 'decimal')").withColumn(
        "value", decimal_value
    )
    bounds_df = exact_quantiles(
        decimals_df, _COLUMN_KEY, [10 * TAIL_PERCENT, 1000 - 10 * TAIL_PERCENT]
    )
    return [
        Rule(row.table_name, row.column_name, "range", *row.bounds)
        for row in bounds_df.collect()
    ]


def _learn_enum_rules(values_df: DataFrame) -> list[Rule]:
    enums_df = (
        values_df.where(
            f"type = 'string' AND n * 100 >= n_values * {MIN_ENUM_VALUE_PERCENT}"
        )
        .groupBy(*_COLUMN_KEY, "n_values")
        .agg(
            F.sort_array(F.collect_list("value")).alias("allowed"),
            F.sum("n").alias("n_covered"),
        )
        .where(f"n_covered * 100 >= n_values * {MIN_ENUM_COVERAGE_PERCENT}")
    )
    return [
        Rule(row.table_name, row.column_name, "enum", allowed=tuple(row.allowed))
        for row in enums_df.collect()
    ]
