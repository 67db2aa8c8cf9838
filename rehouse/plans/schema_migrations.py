"""Versioned schema migrations for stored tables.

The migration ledger is stored in the manifest metadata, so a schema change and its ledger entry commit atomically.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rehouse.operators.frames import literal_frame
from rehouse.operators.ledgers import IRREVERSIBLE_MARKER
from rehouse.plans import schema_statements
from rehouse.storage.paths import Folder
from rehouse.storage.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

LEDGER_TABLE = "schema_versions"
_LEDGER_COLUMNS = ("version", "applied_at", "description", "rollback_sql")


@dataclass(frozen=True, order=True)
class SchemaMigration:
    file_name: str
    sql_text: str

    @property
    def version(self) -> str:
        return self.file_name.partition(".")[0]


@dataclass(frozen=True)
class MigrationResult:
    """A migration's status (skipped, applied, failed or pending) and the snapshot taken ``after`` processing it."""

    migration: SchemaMigration
    status: str
    after: Snapshot


def read_migrations_from_folder(
    spark: SparkSession, path: str
) -> list[SchemaMigration]:
    folder = Folder(spark, path)
    if not folder.is_folder():
        raise FileNotFoundError(f"No such folder: {folder.uri}")
    return [
        SchemaMigration(name, folder.read_text(name))
        for name in folder.names()
        if name.endswith(".sql")
    ]


def read_migrations_from_table(files_df: DataFrame) -> list[SchemaMigration]:
    """Read the ``.sql`` migrations from a DataFrame with ``file_name`` and ``sql_text`` columns."""
    rows = files_df.where("endswith(file_name, '.sql')").collect()
    return [SchemaMigration(row.file_name, row.sql_text) for row in rows]


def migrate_schema(
    store: Store, migrations: Iterable[SchemaMigration], applied_at: str | None = None
) -> list[MigrationResult]:
    """Apply migrations missing from the ledger in file name order, using ``applied_at`` as the timestamp.

    A failed migration is rolled back and stops the run. Several files may share a version; a ledger entry without
    a file name marks all files of its version as applied.
    """
    entries = store.notes.get(LEDGER_TABLE, [])
    applied = {
        (
            entry["description"]
            if entry["description"].endswith(".sql")
            else entry["version"]
        )
        for entry in entries
    }
    results, has_failed = [], False
    for migration in sorted(migrations):
        if migration.file_name in applied or migration.version in applied:
            status = "skipped"
        elif has_failed:
            status = "pending"
        else:
            has_failed = not _try_apply_migration(store, migration, applied_at)
            status = "failed" if has_failed else "applied"
        results.append(MigrationResult(migration, status, store.snapshot()))
    return results


def roll_back(store: Store) -> str | None:
    """Roll back the latest migration and return its version, or None if there is none or it is irreversible."""
    entries = store.notes.get(LEDGER_TABLE, [])
    if not entries:
        return None
    version = entries[-1]["version"]
    rollback_sql = entries[-1]["rollback_sql"]
    if rollback_sql is None or rollback_sql.startswith(IRREVERSIBLE_MARKER):
        log.warning("Migration %s cannot be undone automatically", version)
        return None
    with store.transaction() as txn:
        schema_statements.undo(txn, rollback_sql)
        txn.notes[LEDGER_TABLE] = entries[:-1]
    return version


def record_version(
    txn: Transaction, version: str, rollback_sql: str | None, description: str = ""
) -> None:
    """Append an entry to the ledger, e.g. for a migration that was applied externally."""
    entry = dict(zip(_LEDGER_COLUMNS, (version, txn.time, description, rollback_sql)))
    txn.notes[LEDGER_TABLE] = [*txn.notes.get(LEDGER_TABLE, []), entry]


def get_latest_version(snapshot: Snapshot) -> str | None:
    entries = snapshot.notes.get(LEDGER_TABLE)
    return entries[-1]["version"] if entries else None


def ledger(snapshot: Snapshot) -> DataFrame:
    """Return the history of applied migrations, oldest first."""
    rows = [
        [entry[name] for name in _LEDGER_COLUMNS]
        for entry in snapshot.notes.get(LEDGER_TABLE, [])
    ]
    ledger_df = literal_frame(
        snapshot.spark, rows, ", ".join(f"{name} string" for name in _LEDGER_COLUMNS)
    )
    return ledger_df.withColumn(
        "applied_at", ledger_df.applied_at.cast("timestamp_ntz")
    )


def _try_apply_migration(
    store: Store, migration: SchemaMigration, applied_at: str | None
) -> bool:
    try:
        with store.transaction(applied_at) as txn:
            rollback_sql = schema_statements.execute(txn, migration.sql_text)
            record_version(txn, migration.version, rollback_sql, migration.file_name)
    except schema_statements.StatementFailed as exc:
        log.warning("Migration %s failed: %s", migration.version, exc)
        return False
    return True
