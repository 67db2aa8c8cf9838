"""Approximate statistics from fixed-size sketches, computed in one table scan without shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import column, literal, quoted
from rehouse.functions.types import digits
from rehouse.operators.frames import unpivot_columns
from rehouse.operators.ordering import exact_quantiles

# Sketches of 2 ** 14 entries count distinct values with a standard error of 0.8%.
LOG2_SKETCH_SIZE = 14
# Tracking this many values bounds each frequency error at 0.2% of the row count.
MAX_TRACKED_VALUES = 1500
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DOUBLE_PRECISION_DIGITS = 15


def approx_distinct_sql(value_sql: str) -> str:
    """Build a SQL aggregate that estimates the distinct non-null count. Values are hashed to support any type."""
    hash_sql = f"IF({value_sql} IS NULL, NULL, xxhash64({value_sql}))"
    return f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {LOG2_SKETCH_SIZE}))"


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's approximate distinct count (``est_distinct``) and the exact row count (``n_rows``)."""
    structs_sql = ", ".join(
        f"struct({literal(name)} AS column_name, count(*) AS n_rows, {approx_distinct_sql(quoted(name))} AS est_distinct)"
        for name in columns
    )
    return df.selectExpr(f"array({structs_sql}) AS entries").selectExpr(
        "inline(entries)"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return each column's non-null values estimated to occur in at least ``min_fraction`` of the rows."""
    top_k_sql = (
        f"approx_top_k(value, {MAX_TRACKED_VALUES}, {MAX_TRACKED_VALUES}) AS top"
    )
    return (
        unpivot_columns(df, columns)
        .groupBy("column_name")
        .agg(F.count("*").alias("n_rows"), F.expr(top_k_sql))
        .selectExpr("column_name", "inline(top) AS (value_text, est_count)", "n_rows")
        .where(
            F.col("value_text").isNotNull()
            & (F.col("est_count") >= F.col("n_rows") * min_fraction)
        )
    )


def estimate_quantiles(
    df: DataFrame, col_name: str, per_milles: Sequence[int]
) -> tuple[int, list]:
    """Return a column's non-null count and its approximate quantiles at ``per_milles`` (thousandths).

    The sketch stores doubles, so fall back to exact quantiles if a result exceeds double precision.
    """
    values_df = df.select(column(col_name).alias("value")).dropna()
    sketch = F.percentile_approx(
        "value", [per_mille / 1000 for per_mille in per_milles], QUANTILE_ACCURACY
    )
    n_values, quantiles = values_df.agg(F.count("*"), sketch).first()
    if not n_values:
        return 0, [None] * len(per_milles)
    _, scale = digits(values_df.dtypes[0][1]) or (0, 0)
    if max(map(abs, quantiles)) * 10**scale >= 10**DOUBLE_PRECISION_DIGITS:
        counts_df = values_df.groupBy("value").agg(
            F.count("*").alias("n"), F.lit(n_values).cast("bigint").alias("n_values")
        )
        quantiles = exact_quantiles(counts_df, ["n_values"], per_milles).first().bounds
    return n_values, quantiles


def estimate_key_overlap(staged_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Estimate each table's distinct key count on both sides, in their union and in their intersection.

    Both DataFrames must have two columns: table name and key.
    """
    keys_df = staged_df.toDF("table_name", "staged").unionByName(
        incoming_df.toDF("table_name", "incoming"), True
    )
    sketches = (
        F.theta_sketch_agg(side, LOG2_SKETCH_SIZE).alias(side)
        for side in ("staged", "incoming")
    )
    sketches_df = keys_df.groupBy("table_name").agg(*sketches)
    return sketches_df.selectExpr(
        "table_name",
        "theta_sketch_estimate(staged) AS est_staged",
        "theta_sketch_estimate(incoming) AS est_incoming",
        f"theta_sketch_estimate(theta_union(staged, incoming, {LOG2_SKETCH_SIZE})) AS est_after",
        "theta_sketch_estimate(theta_intersection(staged, incoming)) AS est_matched",
    ).withColumn("est_matched", F.least("est_matched", "est_staged", "est_incoming"))


def deterministic_sample(
    parquet_df: DataFrame, folder_name: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample each row of a Parquet table with probability ``fraction``, treating duplicate rows independently.

    Sampling depends on a row's index in its file, so unlike ``DataFrame.sample`` it is the same on any cluster.
    Files are identified by their path relative to ``folder_name``, since file names repeat across partitions.
    """
    n_buckets = 1 << 32
    relative_path = F.substring_index("_metadata.file_path", f"/{folder_name}", -1)
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), relative_path, "_metadata.row_index"), F.lit(n_buckets)
    )
    return parquet_df.where(bucket < int(fraction * n_buckets))
