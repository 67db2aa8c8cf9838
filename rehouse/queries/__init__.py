"""Built-in jobs that run on a directory of warehouse input tables.

Each job takes a SparkSession and that directory and returns a DataFrame. Jobs that write output use a new directory
under ``spark.checkpoint.dir``. To write their tables elsewhere, call the underlying plan directly.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "legacy_files",
    "quality",
    "profiles",
    "estimates",
    "normal_forms",
    "run_history",
    "schema_changes",
    "streams",
    "predictions",
)


def get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
