"""Approximate statistics for tables that are too large to profile exactly on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.operators import sketches
from rehouse.operators.frames import columns_of_type, literal_frame, union_with_label
from rehouse.operators.rules import group_by_table, violation_rates
from rehouse.operators.scoring import is_redundant
from rehouse.session import map_concurrently
from rehouse.sources.dbf_rows import read_integer_keys
from rehouse.sources.tables import read_staging_data, staging, read_uploaded_files
from rehouse.standard import KEYS, RULES

MEASURES = (
    "orders.amount",
    "products.price",
    "products.stock",
    "shipments.weight",
    "shipments.freight",
)
PER_MILLES = (1, 10, 500, 990, 999)
SAMPLE_FRACTION = 0.1

# Midpoint of 0.5% and 1%: given the sketch's error bound, all values above 1% frequency are found and none below 0.5%.
MIN_VALUE_FREQUENCY = 0.0075


def approx_column_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for all string and date columns and flag candidates for dimension tables."""
    estimates_df = union_with_label(
        {
            name: sketches.estimate_distinct_counts(
                df, columns_of_type(df, "string", "date")
            )
            for name, df in read_staging_data(spark, data_dir).items()
        }
    )
    return estimates_df.withColumn(
        "redundant", is_redundant(F.col("est_distinct"), F.col("n_rows"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values, such as placeholders, that make up roughly 1% or more of a string or integer column."""
    return union_with_label(
        {
            name: sketches.find_frequent_values(
                df, columns_of_type(df, "string", "bigint"), MIN_VALUE_FREQUENCY
            )
            for name, df in read_staging_data(spark, data_dir).items()
        }
    )


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each measure column to help choose range rule bounds."""

    def compute_quantile_rows(qualified_name: str) -> list[tuple]:
        table, col_name = qualified_name.split(".")
        n_values, bounds = sketches.estimate_quantiles(
            staging(spark, data_dir, table), col_name, PER_MILLES
        )
        return [
            (qualified_name, per_mille, n_values, bound)
            for per_mille, bound in zip(PER_MILLES, bounds)
        ]

    rows = [
        row
        for quantile_rows in map_concurrently(spark, compute_quantile_rows, MEASURES)
        for row in quantile_rows
    ]
    return literal_frame(
        spark,
        rows,
        "column_name string, per_mille int, n_values bigint, bound decimal(22,2)",
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the staged, incoming, overlapping and resulting key counts for the next upsert."""
    staged_df = union_with_label(
        {
            name: staging(spark, data_dir, name).selectExpr(f"{key} AS key")
            for name, key in KEYS.items()
        }
    )
    placeholders_df = literal_frame(
        spark, [(name, None) for name in KEYS], "table_name string, key bigint"
    )
    return sketches.estimate_key_overlap(
        staged_df.union(placeholders_df),
        read_integer_keys(read_uploaded_files(spark, data_dir), KEYS),
    )


def sampled_violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate violation rates for the standard rules from a 10% sample of the staging data."""

    def sample_table(name: str) -> DataFrame:
        return sketches.deterministic_sample(
            staging(spark, data_dir, name), f"stg_{name}.parquet", SAMPLE_FRACTION
        )

    rates_df = union_with_label(
        {
            name: violation_rates(sample_table(name), rules)
            for name, rules in group_by_table(RULES).items()
        }
    )
    return rates_df.selectExpr(
        "table_name",
        "column_name",
        "n_rows AS n_sampled",
        "n_violations",
        "rate AS est_rate",
    )
