"""Profile a table's columns with exact statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.conditions import most_frequent
from rehouse.functions.sql_text import literal, quoted
from rehouse.operators.frames import unpivot_columns, literal_frame


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, empty-string and distinct counts and its most frequent value in one scan."""
    counts_df = (
        unpivot_columns(df, df.columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    placeholders = [(name, None, 0) for name in df.columns]
    return (
        counts_df.union(
            literal_frame(
                df.sparkSession,
                placeholders,
                "column_name string, value string, n bigint",
            )
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(IF(value = '', n, 0)) AS n_empty"),
            F.expr("count(value) AS n_distinct"),
            F.expr("count(value) / greatest(sum(n), 1) AS distinct_ratio"),
            most_frequent(F.col("value"), F.col("n")).alias("top_value"),
            F.expr("max(IF(value IS NULL, 0, n)) AS top_count"),
        )
    )


def null_patterns(df: DataFrame) -> DataFrame:
    """Return each observed combination of ``null_columns``, with its ``n_rows`` and ``row_share``."""
    null_flags_sql = ", ".join(
        f"IF({quoted(name)} IS NULL, '1', '0')" for name in df.columns
    )
    col_names_sql = f"array({', '.join(map(literal, df.columns))})"
    return (
        df.groupBy(F.expr(f"concat({null_flags_sql}) AS flags"))
        .agg(F.count("*").alias("n_rows"))
        .selectExpr(
            f"filter({col_names_sql}, (name, place) -> substring(flags, place + 1, 1) = '1') AS names",
            "n_rows",
        )
        .select(
            F.array_join("names", ",").alias("null_columns"),
            F.size("names").alias("n_null_columns"),
            "n_rows",
            F.try_divide("n_rows", df.agg(F.count("*")).scalar()).alias("row_share"),
        )
    )


def count_non_nulls(df: DataFrame) -> dict[str, int]:
    """Return the number of non-null values in each column."""
    if not df.columns:
        return {}
    return dict(
        zip(
            df.columns,
            df.selectExpr(*(f"count({quoted(name)})" for name in df.columns)).first(),
        )
    )
