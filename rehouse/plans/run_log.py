"""Persistent log of migration runs: loads, quality issues and errors, each tagged with its run ID."""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import to_ddl
from rehouse.operators.frames import literal_frame
from rehouse.storage.store import Store, utc_now_iso

log = logging.getLogger(__name__)

LOG_TABLES = {
    "loads": {
        "table_name": "string",
        "n_files": "bigint",
        "n_broken": "bigint",
        "n_processed": "bigint",
        "n_rejected": "bigint",
        "n_before": "bigint",
        "n_after": "bigint",
        "status": "string",
        "time": "string",
    },
    "issues": {
        "table_name": "string",
        "issue_type": "string",
        "n": "bigint",
        "details": "string",
        "time": "string",
    },
    "errors": {"context": "string", "error": "string", "time": "string"},
    "normalized": {"table_name": "string", "n_rows": "bigint", "time": "string"},
}


class Run:
    """Thread-safe log of a single run. Starts a new run unless ``resume`` is set and there is a run to resume."""

    def __init__(self, store: Store, resume: bool = False):
        self.store = store
        self.spark = store.spark
        self.is_resumed = resume and "last_run" in store.notes
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)
        self.run_id, self.start_time = store.notes.get("last_run", (0, None))
        if self.is_resumed:
            return
        with store.transaction() as txn:
            self.run_id, self.start_time = txn.notes["last_run"] = [
                self.run_id + 1,
                utc_now_iso(),
            ]
            for table_name, columns in LOG_TABLES.items():
                txn.create(table_name, {"run_id": "bigint", **columns})

    def record(self, table_name: str, df: DataFrame) -> None:
        """Append a DataFrame of any size to a log table."""
        with self._locks[table_name], self.store.transaction() as txn:
            txn.append(table_name, df.selectExpr(f"{self.run_id}L AS run_id", "*"))

    def record_rows(self, table_name: str, rows: Iterable[tuple]) -> None:
        """Append a small batch of rows to one of ``LOG_TABLES``. Resumed runs skip issues and errors already logged."""
        if rows := list(rows):
            new_df = literal_frame(self.spark, rows, to_ddl(LOG_TABLES[table_name]))
            if self.is_resumed and table_name in ("issues", "errors"):
                new_df = new_df.join(
                    self.entries(table_name), new_df.drop("time").columns, "left_anti"
                )
            self.record(table_name, new_df.coalesce(1))

    def log_errors(self, errors: Iterable[tuple[str, str]]) -> None:
        """Log errors given as ``(context, message)`` pairs."""
        timestamped_errors = [
            (context, message, utc_now_iso()) for context, message in errors
        ]
        for context, message, _ in timestamped_errors:
            log.warning("%s: %s", context, message)
        self.record_rows("errors", timestamped_errors)

    @contextmanager
    def surviving(self, context: str) -> Iterator[None]:
        """Suppress any exception raised in the block and log it as an error."""
        try:
            yield
        except Exception as exc:
            log.debug("Failure in %s", context, exc_info=True)
            self.log_errors([(context, format_exception(exc))])

    def entries(self, table_name: str) -> DataFrame:
        """Return this run's rows from a log table."""
        return (
            self.store.read(table_name)
            .where(F.col("run_id") == self.run_id)
            .drop("run_id")
        )


def format_exception(exc: BaseException) -> str:
    """Return the exception's type and message without the JVM stack trace that Spark appends."""
    return f"{type(exc).__name__}: " + str(exc).partition("\n\tat ")[0].strip()
