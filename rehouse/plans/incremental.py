"""Idempotent incremental loading that is safe to interrupt and restart."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.plans.loading import upsert_records
from rehouse.session import run_concurrently
from rehouse.sources.dbf import BLOCK_BYTES, DbfFiles, with_table_names
from rehouse.sources.dbf_rows import read_typed_rows
from rehouse.storage.scratch import materialize, materialize_with_metrics, scratch_scope
from rehouse.storage.store import Store


@dataclass(frozen=True)
class IncrementalLoad:
    """Incrementally upserts new files into a keyed table, tracking processed files in a ledger table.

    The table and the ledger are committed atomically. A run interrupted before the commit changes neither, so
    the next run reprocesses the same files without losing or duplicating rows.
    """

    store: Store
    table: str
    key: str
    columns: Mapping[str, str]

    @property
    def ledger(self) -> str:
        """Name of the table that records each loaded file's ``file_id``, ``run_no`` and ``n_processed`` count."""
        return f"{self.table}/loaded_files"

    @property
    def broken(self) -> str:
        """Name of the table of unreadable files, which are not retried."""
        return f"{self.table}/broken_files"

    def run_on_folder(self, root: str) -> int:
        """Load the unprocessed files under ``root`` without opening any others. Return how many were readable."""
        return self._load(
            DbfFiles.from_folder(self.store.spark, root, self._unfinished)
        )

    def run_on_uploads(self, uploads_df: DataFrame) -> int:
        """Load the unprocessed files in ``uploads_df``. Return how many were readable."""
        pending_df, id_range = materialize_with_metrics(
            self._unfinished(with_table_names(uploads_df)).select("file_id"),
            low=F.min("file_id"),
            high=F.max("file_id"),
        )
        # The range predicate is pushed down to the scan, which skips the contents of older files.
        recent_df = uploads_df.where(
            F.col("file_id").between(id_range["low"], id_range["high"])
        )
        pending_files = (
            DbfFiles.from_frame(recent_df).of_table(self.table).among(pending_df)
        )
        with scratch_scope(self.store.spark):
            return self._load(DbfFiles(materialize(pending_files.files, BLOCK_BYTES)))

    def contributions(self) -> DataFrame:
        """Return the ledger with the number of current table rows sourced from each file (``n_current``)."""
        counts_df = (
            self.store.read(self.table)
            .groupBy("file_id")
            .agg(F.count("*").alias("n_current"))
        )
        return (
            self.store.read(self.ledger)
            .join(counts_df, "file_id", "left")
            .fillna({"n_current": 0})
        )

    def _unfinished(self, listing_df: DataFrame) -> DataFrame:
        listing_df = listing_df.where(F.col("table_name") == self.table)
        for name in (self.ledger, self.broken):
            if name in self.store:
                listing_df = listing_df.join(
                    self.store.read(name).select("file_id"), "file_id", "left_anti"
                )
        return listing_df

    def _load(self, files: DbfFiles) -> int:
        with scratch_scope(self.store.spark), self.store.transaction() as txn:
            run_no = txn.notes[self.ledger] = txn.notes.get(self.ledger, 0) + 1
            processed_df = files.record_counts().selectExpr(
                "file_id", f"{run_no} AS run_no", "n_live AS n_processed"
            )
            _, n_files, _ = run_concurrently(
                self.store.spark,
                lambda: upsert_records(
                    txn,
                    self.table,
                    read_typed_rows(files, self.columns),
                    self.key,
                    may_be_late=True,
                ),
                lambda: txn.append(self.ledger, processed_df),
                lambda: txn.append(self.broken, files.broken()),
            )
        return n_files
