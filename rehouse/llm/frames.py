"""Shared Spark helpers for the corpus operators: adding computed columns and processing data in bounded batches."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rehouse.llm.arrays import pieces
from rehouse.storage.scratch import materialize

CHUNK_BYTES = 4 << 20
BATCH_BYTES = 16 << 20
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct goes through ``explode`` so that Spark does not recompute it for each filter on one of its fields.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    exploded = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return (
        exploded.drop(*exploded.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``input_col`` in chunks of at most ``max_bytes``."""
    limit_arrow_batch_size(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def process_batch(values: pa.Array) -> pa.Array:
        results = [to_struct_array(func(chunk)) for chunk in pieces(values, max_bytes)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return with_fields(df, F.arrow_udf(process_batch, struct_type)(input_col))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table in the shared directory, with immediate shuffle file cleanup."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def blocks(df: DataFrame, row_bytes: Column, block_bytes: int) -> Iterator[pa.Table]:
    """Lazily collect ``df`` in hash-partitioned blocks of about ``block_bytes``. Always yields at least one block."""
    n_blocks = math.ceil((df.agg(F.sum(row_bytes)).first()[0] or 1) / block_bytes)
    for block_idx in range(n_blocks):
        yield df.where(F.pmod(F.xxhash64(*df.columns), n_blocks) == block_idx).toArrow()


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1), so task retries produce the same result."""
    return F.pmod(F.xxhash64(*columns), 1 << 52) / float(1 << 52)
