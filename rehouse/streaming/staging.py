"""Streaming jobs that load staging tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rehouse.plans.loading import upsert_records
from rehouse.session import run_concurrently
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.dbf_rows import read_typed_rows
from rehouse.storage.store import Store, Transaction
from rehouse.streaming.commits import StoreStreamWriter


def upsert_files(
    uploads_df: DataFrame,
    store: Store,
    table: str,
    key: str,
    columns: Mapping[str, str],
) -> StoreStreamWriter:
    """Upsert records from a table's incoming DBF files. A late-arriving file never overwrites a newer file's records.

    Records without a key go to the table's rejects, and corrupt files go to ``<table>/broken_files``.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        files = DbfFiles(batch_df)
        run_concurrently(
            store.spark,
            lambda: upsert_records(
                txn, table, read_typed_rows(files, columns), key, may_be_late=True
            ),
            lambda: txn.append(f"{table}/broken_files", files.broken()),
        )

    return StoreStreamWriter(
        DbfFiles.from_frame(uploads_df).of_table(table).files,
        store,
        table,
        process_batch,
    )


def append_deduplicated(
    df: DataFrame, store: Store, table: str, record_id_col: str
) -> StoreStreamWriter:
    """Append records deduplicated on ``record_id_col``, no matter how far apart the duplicates arrive."""
    deduped_df = df.dropDuplicates([record_id_col])
    return StoreStreamWriter(
        deduped_df,
        store,
        table,
        lambda txn, batch_df: txn.append(table, batch_df),
        has_large_state=True,
    )
