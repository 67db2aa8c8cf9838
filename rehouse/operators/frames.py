"""Utilities for building and reshaping DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rehouse.functions.sql_text import literal, quoted
from rehouse.session import shuffle_partitions


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as settings or totals. Uses Arrow to avoid a Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_frame(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {quoted(name)}"
        for name, dtype in column_types.items()
    ]
    return spark.range(0).where("false").selectExpr(*null_exprs)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union all DataFrames by column name."""
    return functools.reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union all DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a Column that explodes each input row into ``rows``, given as mappings of name to Column or literal."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``column_name`` and the ``value`` cast to string."""
    if not columns:
        null_exprs = (
            "CAST(NULL AS string) AS column_name",
            "CAST(NULL AS string) AS value",
        )
        return df.where("false").selectExpr(*map(quoted, id_columns), *null_exprs)
    pairs_sql = ", ".join(
        f"struct({literal(name)} AS column_name, CAST({quoted(name)} AS string) AS value)"
        for name in columns
    )
    return df.selectExpr(*map(quoted, id_columns), f"inline(array({pairs_sql}))")


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns whose type, ignoring precision and length, is one of ``types``."""
    return [name for name, dtype in df.dtypes if dtype.partition("(")[0] in types]


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the planner puts the size of a frame within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def repartition_for_compute(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive relative to the input size.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce these rows into too few tasks. The
    columns are hashed explicitly so that Spark does not reuse the partitioning of an earlier AQE shuffle on them.
    """
    return df.repartition(
        shuffle_partitions(df.sparkSession), F.xxhash64(*map(quoted, columns))
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting a DataFrame that may be much larger than its input.

    The optimizer assumes that a Python task or generator outputs as much data as it reads. It has no size estimate
    for an RDD, even an empty one, so this union defers the decision until AQE has measured the actual size.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))
