"""A store of Parquet tables with atomic multi-table transactions.

Spark cannot safely overwrite, upsert or alter a plain Parquet table. Each write therefore goes to a new directory,
and a small JSON manifest lists the directories in each table; publishing the next manifest commits the change.
Readers never see a partial load, and a failed job leaves the tables unchanged. Nothing is overwritten or deleted.

The manifest stays small regardless of table size or age: keyed writes partition rows into a bounded number of key
ranges, and appends compact the smallest parts once there are many. Only one application may write to a store at a time.
"""

from __future__ import annotations

import bisect
import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rehouse.functions.sql_text import column, to_ddl, quoted
from rehouse.operators.frames import empty_frame, union_all
from rehouse.operators.ordering import assign_row_ids
from rehouse.storage.key_ranges import (
    PARTITION_COLUMNS,
    RewritePlan,
    lowest_first,
    position_quantiles,
    plan_rewrite,
)
from rehouse.storage.layout import LOAD_TIME, SERIAL, Part, Table
from rehouse.storage.paths import Folder

MAX_APPENDED_PARTS = 32


def utc_now_iso() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return (
        datetime.now(timezone.utc)
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer modified a table after this transaction began."""


class Snapshot:
    """A read-only view of one version of a store. ``notes`` holds small metadata values committed with the tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, Table],
        notes: dict[str, Any],
    ):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def count(self, name: str) -> int:
        """Return a table's row count as recorded at write time, or 0 if it does not exist."""
        return self.tables[name].n_rows if name in self else 0

    def read(self, name: str) -> DataFrame:
        """Read a table's current contents. The DataFrame does not reflect later changes."""
        if name not in self:
            raise KeyError(f"No table {name} in {self.root}")
        return self._scan(self.tables[name])

    def _scan(self, table: Table) -> DataFrame:
        groups = defaultdict(list)
        for part in table.parts:
            groups[
                to_ddl(part.columns), *table.projection(part.columns, part.fill)
            ].append(f"{self.root}/{part.path}")
        scans = [
            self.spark.read.schema(schema or StructType())
            .parquet(*paths)
            .selectExpr(*projection)
            for (schema, *projection), paths in groups.items()
        ]
        return union_all(scans) if scans else empty_frame(self.spark, table.columns)


class Transaction(Snapshot):
    """A set of changes that stay isolated until committed. Threads may modify different tables concurrently.

    ``time`` is the timestamp used for generated load-time columns.
    """

    def __init__(self, base: Snapshot, time: str):
        super().__init__(base.spark, base.root, dict(base.tables), dict(base.notes))
        self.time = time

    def create(self, name: str, columns: Mapping[str, str]) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, Table(dict(columns)))

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self.tables.pop(name, None)

    def widen(self, name: str, columns: Mapping[str, str]) -> None:
        """Add or widen columns so that the table can hold values of the given types."""
        self.tables[name] = self.tables[name].widened(columns)

    def add_column(
        self,
        name: str,
        column_name: str,
        type_: str,
        default: str | None = None,
        generated: str | None = None,
    ) -> None:
        """Add a column if it does not exist, with a constant ``default`` (as a string) or a ``generated`` value.

        Existing rows are backfilled on read with the default as of this call; no data is rewritten.
        """
        backfill = self.time if generated == LOAD_TIME else default
        self.tables[name] = self.tables[name].with_column(
            column_name, type_, backfill, generated
        )

    def drop_column(self, name: str, column_name: str) -> None:
        """Drop a column if it exists. Re-adding a column with the same name does not restore its values."""
        self.tables[name] = self.tables[name].without_column(column_name)

    def replace(self, name: str, rows: DataFrame) -> int:
        """Replace the table's data and schema with ``rows`` and return the number of rows written."""
        return self._write(name, rows, onto=Table())

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows and return the number written.

        The table is created, and columns are added or widened, as needed. Column names match case-insensitively,
        and missing columns take their defaults.
        """
        rows = self.with_generated(name, rows)
        n_rows = self._write(name, rows, onto=self.tables.get(name, Table()))
        self._merge_small_parts(name)
        return n_rows

    def with_generated(self, name: str, rows: DataFrame) -> DataFrame:
        """Add any generated columns missing from ``rows``. Allocated serial numbers are never reused."""
        table = self.tables.get(name, Table())
        input_columns = {col_name.lower() for col_name in rows.columns}
        missing = {
            col: kind
            for col, kind in table.generated.items()
            if col.lower() not in input_columns
        }
        if SERIAL in missing.values():
            rows = assign_row_ids(rows, "_serial", after=table.last_serial)
            self.tables[name] = replace(
                table, last_serial=table.last_serial + rows.count()
            )
        for col_name, kind in missing.items():
            value = F.col("_serial") if kind == SERIAL else F.lit(self.time)
            rows = rows.withColumn(col_name, value.cast(table.columns[col_name]))
        return rows.drop("_serial") if missing else rows

    def append_split(
        self,
        rows: DataFrame,
        flag_col: str,
        passed_table: str,
        failed_table: str,
        error_cols: Sequence[str] = (),
    ) -> None:
        """Append each row to one of two tables in a single pass, routed by the boolean column ``flag_col``.

        ``flag_col`` is not stored, and ``error_cols`` are included only in ``failed_table``.
        """
        data_dir = _new_data_path(passed_table)
        counts = Observation()
        routed_df = rows.withColumn(
            "_route", F.when(column(flag_col), "passed").otherwise("failed")
        ).drop(flag_col)
        count_exprs = (
            F.count_if(F.col("_route") == route).alias(route)
            for route in ("passed", "failed")
        )
        routed_df.observe(counts, *count_exprs).write.partitionBy("_route").parquet(
            f"{self.root}/{data_dir}"
        )
        for name, route, df in (
            (passed_table, "passed", rows.drop(flag_col, *error_cols)),
            (failed_table, "failed", rows.drop(flag_col)),
        ):
            table = self.tables.get(name, Table())
            self.tables[name] = table.with_rows(
                f"{data_dir}/_route={route}", dict(df.dtypes), counts.get[route]
            )
            self._merge_small_parts(name)

    def rewrite(
        self,
        name: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame, RewritePlan], DataFrame],
    ) -> None:
        """Rewrite only the key ranges that cover a key in ``keys_df``, applying ``transform`` to all their rows.

        ``transform`` must partition its output using the plan it receives, and may only add rows with these keys.
        """
        table = self.tables[name]
        if (plan := plan_rewrite(table, keys_df)) is None:
            return
        rows = transform(self._scan(replace(table, parts=plan.stale)), plan)
        data_dir = _new_data_path(name)
        sorted_df = rows.sortWithinPartitions(
            *PARTITION_COLUMNS, *map(quoted, plan.key)
        ).drop("_slot")
        sorted_df.write.partitionBy("_range").parquet(f"{self.root}/{data_dir}")

        written_df = self.spark.read.schema(sorted_df.schema).parquet(
            f"{self.root}/{data_dir}"
        )
        stats = (
            written_df.groupBy("_range")
            .agg(F.count("*"), position_quantiles(plan.position))
            .collect()
        )
        columns = dict(rows.drop(*PARTITION_COLUMNS).dtypes)
        parts = [
            Part(f"{data_dir}/_range={i}", columns, n, {}, plan.starts[i], quantiles)
            for i, n, quantiles in stats
        ]
        parts = sorted(plan.kept + parts, key=lambda part: lowest_first(part.start))
        self.tables[name] = replace(table, parts=parts, filed_by=plan.position)

    def refill(self, name: str, rows: DataFrame) -> int:
        """Overwrite a table's rows, keeping its columns and defaults, and return the number written."""
        return self._write(name, rows, onto=replace(self.tables[name], parts=[]))

    def compact(self, name: str) -> None:
        """Rewrite a table into evenly sized files that contain only its current columns."""
        self.refill(name, self.read(name).hint("rebalance"))

    def _write(self, name: str, rows: DataFrame, onto: Table) -> int:
        data_dir = _new_data_path(name)
        counts = Observation()
        rows.observe(counts, F.count("*").alias("n_rows")).write.parquet(
            f"{self.root}/{data_dir}"
        )
        n_rows = counts.get["n_rows"]
        self.tables[name] = onto.with_rows(data_dir, dict(rows.dtypes), n_rows)
        return n_rows

    def _merge_small_parts(self, name: str) -> None:
        table = self.tables[name]
        if table.filed_by is None and len(table.parts) > MAX_APPENDED_PARTS:
            parts = sorted(table.parts, key=lambda part: -part.n_rows)
            n_retained = MAX_APPENDED_PARTS // 2
            small_parts_df = self._scan(replace(table, parts=parts[n_retained:]))
            self._write(
                name,
                small_parts_df.hint("rebalance"),
                onto=replace(table, parts=parts[:n_retained]),
            )


class Store(Snapshot):
    """The latest committed version of the tables under ``root``. The directory need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)
        self._commit_lock = threading.Lock()
        self.version = _find_latest_version(self._folder)
        manifest = (
            json.loads(self._folder.read_text(_manifest_path(self.version)))
            if self.version
            else {}
        )
        tables = {
            name: Table.from_dict(table)
            for name, table in manifest.get("tables", {}).items()
        }
        super().__init__(spark, self._folder.uri, tables, manifest.get("notes", {}))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current version, which stays readable after later commits."""
        return Snapshot(self.spark, self.root, self.tables, self.notes)

    @contextmanager
    def transaction(self, time: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises. ``time`` defaults to now."""
        base = self.snapshot()
        txn = Transaction(base, time or utc_now_iso())
        yield txn
        with self._commit_lock:
            tables = _apply_diff(base.tables, txn.tables, self.tables)
            self.commit(tables, _apply_diff(base.notes, txn.notes, self.notes))

    def commit(self, tables: dict[str, Table], notes: dict[str, Any]) -> None:
        """Publish the next manifest."""
        version = self.version + 1
        manifest = {
            "version": version,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "notes": notes,
        }
        try:
            self._folder.publish_text(_manifest_path(version), json.dumps(manifest))
        except FileExistsError as exc:
            raise ConcurrentModificationError(
                f"{self.root} was changed by another writer"
            ) from exc
        self.version, self.tables, self.notes = version, tables, notes

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a single table in its own transaction and return its new contents."""
        with self.transaction() as txn:
            txn.replace(name, rows)
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List the data directories that no table references. They are safe to delete once no job is running."""
        referenced = {
            part.path.split("/")[1]
            for table in self.tables.values()
            for part in table.parts
        }
        return [
            f"{self.root}/data/{name}"
            for name in self._folder.names("data")
            if name not in referenced
        ]


def _apply_diff(before: dict, after: dict, current: dict) -> dict:
    """Return ``current`` with the changes from ``before`` to ``after`` applied, raising on a write conflict."""
    merged = dict(current)
    for name in sorted(before.keys() | after.keys()):
        if after.get(name) is before.get(name):
            continue
        if current.get(name) != before.get(name):
            raise ConcurrentModificationError(
                f"{name} was changed by another transaction"
            )
        if name in after:
            merged[name] = after[name]
        else:
            del merged[name]
    return merged


def _new_data_path(name: str) -> str:
    return f"data/{re.sub('[^0-9A-Za-z]+', '-', name)[:100]}-{uuid.uuid4().hex}"


def _manifest_path(version: int) -> str:
    return f"manifests/{version:012d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
    upper_bound = 1
    while folder.exists(_manifest_path(upper_bound)):
        upper_bound *= 2
    return bisect.bisect(
        range(1, upper_bound),
        False,
        key=lambda version: not folder.exists(_manifest_path(version)),
    )
