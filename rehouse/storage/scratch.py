"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet rather than cached. They survive executor loss, downstream steps
benefit from column pruning, and the planner has accurate size statistics when it chooses a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rehouse.session import is_local
from rehouse.storage.paths import Folder

ROW_GROUP_BYTES = 64 << 20

_scratch_roots: dict[str, str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rehouse-"))
    return sc.getCheckpointDir()


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for results that should outlive the application."""
    return f"{get_checkpoint_dir(spark)}/rehouse/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted with the current scratch scope, or on application exit if there is none."""
    return f"{_current_scope.get() or _get_scratch_root(spark)}/{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, max_row_bytes: int | None = None, *, dense: bool = False
) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so that it is computed only once.

    Spark reads a row group in batches of thousands of rows, regardless of their size. For large rows, pass
    ``max_row_bytes`` to keep row groups small enough to fit in memory. ``dense`` selects stronger (zstd) compression.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    options = (
        {"parquet.block.row.count.limit": max(ROW_GROUP_BYTES // max_row_bytes, 1)}
        if max_row_bytes
        else {}
    )
    frame.write.options(**options).parquet(path, compression="zstd" if dense else None)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, max_row_bytes: int | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(
        frame.observe(observation, *metric_exprs), max_row_bytes
    )
    return materialized_df, observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(frame, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block when it exits, rather than on application exit."""
    with Folder(spark, _get_scratch_root(spark)).temporary_folder("scope") as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = Folder(
            spark, f"{checkpoint_dir}/rehouse"
        ).new_temporary_folder("scratch")
    return _scratch_roots[checkpoint_dir]
