"""Table stores and working directories for the built-in jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rehouse.session import map_concurrently
from rehouse.sources.folders import write_site_folders
from rehouse.sources.tables import read_table
from rehouse.storage.scratch import new_persistent_path, new_scratch_path
from rehouse.storage.store import Store


def new_store(
    spark: SparkSession, purpose: str, tables: Mapping[str, DataFrame] | None = None
) -> Store:
    """Create a store in a new shared directory, optionally seeded with ``tables``."""
    store = Store(spark, new_persistent_path(spark, purpose))
    if tables:
        with store.transaction() as txn:
            map_concurrently(
                spark, lambda name: txn.replace(name, tables[name]), tables
            )
    return store


def unpack_uploads(spark: SparkSession, data_dir: str, table: str = "dbf_files") -> str:
    """Extract all files from an uploads table into a scratch directory tree, and return its root."""
    root = new_scratch_path(spark)
    write_site_folders(read_table(spark, data_dir, table), root)
    return root
