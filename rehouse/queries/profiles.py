"""Jobs that profile legacy tables: normalization scores, column statistics, keys and dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.operators import dependencies, determinants, profiling, scoring
from rehouse.operators.frames import columns_of_type, union_with_label
from rehouse.session import map_concurrently
from rehouse.sources.tables import (
    LOAD_COLUMNS,
    read_staging_data,
    staging,
    read_staging_records,
    read_uploaded_files,
)
from rehouse.standard import DATA_COLUMNS, KEYS

MIN_KEY_UNIQUENESS = 0.75


def normalization_score_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each uploaded file's need for normalization from its first 500 rows, with recommendations."""
    scores_df = scoring.score_files(read_uploaded_files(spark, data_dir))
    return scores_df.selectExpr(
        "file_id", "CAST(n_rows AS int) AS n_rows", "score", "details", "severity"
    )


def normalization_score_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each staging table's need for normalization using all its rows."""
    scores_df = scoring.score_tables(spark, read_staging_data(spark, data_dir))
    redundant_cols = F.array_join("redundant", ",").alias("redundant_columns")
    return scores_df.select(
        "table_name",
        "n_rows",
        "n_columns",
        redundant_cols,
        "null_ratio",
        "score",
        "label",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, empty string and distinct counts and the most frequent value for each staging column."""
    return union_with_label(
        {
            name: profiling.profile_columns(df)
            for name, df in read_staging_data(spark, data_dir).items()
        }
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which shipment columns are null together, to help decide how to split the table."""
    return profiling.null_patterns(
        staging(spark, data_dir, "shipments").drop(*LOAD_COLUMNS)
    )


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between all pairs of shipment columns."""
    return determinants.functional_dependencies(
        read_staging_records(spark, data_dir, "shipments").drop(*LOAD_COLUMNS)
    )


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate primary keys: minimal column sets that uniquely identify most rows of a table."""
    tables = read_staging_data(spark, data_dir, KEYS)
    candidates = map_concurrently(
        spark,
        lambda df: dependencies.find_approximate_keys(df, MIN_KEY_UNIQUENESS),
        tables.values(),
    )
    return union_with_label(dict(zip(tables, candidates)))


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each integer column's value containment in each table's ID column to suggest foreign keys."""
    tables = read_staging_data(spark, data_dir)
    integer_tables = {
        name: df.select(columns_of_type(df, "bigint")) for name, df in tables.items()
    }
    id_cols = [
        f"{name}.{next(iter(columns))}" for name, columns in DATA_COLUMNS.items()
    ]
    return dependencies.measure_containment(integer_tables, id_cols)
