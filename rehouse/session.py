"""Spark session setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings only affect performance; the library returns the same results on any session.
TUNING_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("rehouse").config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so that large tables do not block small ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda job: job(), jobs)
