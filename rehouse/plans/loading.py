"""Load DBF files into staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rehouse.functions.sql_text import column
from rehouse.functions.types import digits, is_lossy_cast, wider_type
from rehouse.operators.keys import get_latest_rows, keep_last
from rehouse.operators.scoring import score_files
from rehouse.plans.run_log import LOG_TABLES, Run
from rehouse.plans.writes import merge, rejects_table_name
from rehouse.session import map_concurrently, run_concurrently
from rehouse.sources.dbf import FILE_ORDER, DbfFiles
from rehouse.sources.dbf_rows import read_typed_rows
from rehouse.sources.dbf_schemas import Schemas, infer_schemas
from rehouse.sources.run_reports import SCORE_ISSUE
from rehouse.storage.scratch import materialize, materialize_with_metrics
from rehouse.storage.store import Store, Transaction, utc_now_iso

# The status of a table after a load.
LOADED_STATUS = "INCREMENTAL_SYNC"
FAILED = "FAILED"

# Prefixes for a load error's context (followed by the table name) and for broken-file error messages.
LOAD_CONTEXT_PREFIX = "Migration-"
BROKEN_FILE_PREFIX = "Broken file "

# Source file metadata stored on each staged row, in addition to rec_no.
LINEAGE_COLUMNS = ("site_id", "file_id", "uploaded_at")


class LoadResult(NamedTuple):
    n_processed: int
    n_rejected: int


def load_tables(
    files: DbfFiles,
    staging: Store,
    run: Run,
    keys: Mapping[str, str],
    declared: Schemas | None = None,
    *,
    code_pages: bool = False,
    strict: bool = False,
    error_per_file: bool = False,
) -> DataFrame:
    """Load every table in ``files``, upserting those with an entry in ``keys`` and appending the rest.

    Normalization scores and broken files are logged first. To keep the run report small, one error is logged per
    table with broken files, unless ``error_per_file`` is set. Each table loads in its own transaction, so a failed
    table is logged and left unchanged while the others continue. Returns the run's per-table load metrics.
    """
    widened_schemas = {
        table: _widen_to_stored_types(columns, staging, table)
        for table, columns in (declared or {}).items()
    }
    catalog_df = files.catalog().where("table_name IS NOT NULL")
    file_counts_df = catalog_df.groupBy("table_name").agg(
        F.expr("count(*) AS n_files"), F.expr("count(problem) AS n_broken")
    )
    tables, schemas, *_ = run_concurrently(
        files.spark,
        file_counts_df.collect,
        lambda: infer_schemas(files, widened_schemas, strict),
        lambda: run.record("broken_files", files.broken()),
        lambda: log_scores(files, run),
    )
    if error_per_file:
        context_sql = f"'{LOAD_CONTEXT_PREFIX}' || table_name"
        error_sql = f"'{BROKEN_FILE_PREFIX}' || path || ': ' || problem"
        errors_df = run.entries("broken_files").selectExpr(
            context_sql, error_sql, f"'{utc_now_iso()}'"
        )
        run.record("errors", errors_df.toDF(*LOG_TABLES["errors"]))
    else:
        run.log_errors(
            (
                LOAD_CONTEXT_PREFIX + name,
                f"Skipped {n_broken} broken files, named in the log's broken_files",
            )
            for name, _, n_broken in tables
            if n_broken
        )

    def load_with_metrics(table: Row) -> tuple:
        name = table.table_name
        n_before, result = staging.count(name), None
        if name in schemas:
            with run.surviving(LOAD_CONTEXT_PREFIX + name):
                table_files = files.of_table(name)
                result = load_table(
                    table_files,
                    staging,
                    name,
                    schemas[name],
                    keys.get(name),
                    code_pages,
                    strict,
                )
        return (
            *table,
            *(result or LoadResult(0, 0)),
            n_before,
            staging.count(name),
            LOADED_STATUS if result else FAILED,
            utc_now_iso(),
        )

    run.record_rows("loads", map_concurrently(files.spark, load_with_metrics, tables))
    return run.entries("loads")


def load_table(
    files: DbfFiles,
    staging: Store,
    name: str,
    columns: Mapping[str, str],
    key: str | None,
    code_pages: bool = False,
    strict: bool = False,
) -> LoadResult:
    """Load one table's files losslessly. ``columns`` is the schema from the file headers."""
    if key is not None:
        columns = {key: "bigint", **columns}
    records = read_typed_rows(
        files,
        columns,
        LINEAGE_COLUMNS,
        lossless=True,
        code_pages=code_pages,
        strict=strict,
    )
    with staging.transaction() as txn:
        if key is None:
            return LoadResult(txn.append(name, records), 0)
        return upsert_records(txn, name, records, key)


def upsert_records(
    change: Transaction,
    name: str,
    records: DataFrame,
    key: str,
    may_be_late: bool = False,
) -> LoadResult:
    """Upsert the latest record per key in file order, and write records with a null key to the rejects table.

    Incoming records overwrite stored rows. If ``may_be_late`` is set for late-arriving files, a stored row from a
    later file is kept instead.
    """
    records, metrics = materialize_with_metrics(
        records, n_processed=F.count("*"), n_keyed=F.count(column(key))
    )
    if name in change:
        records = _downcast_to_stored_types(records, change.tables[name].columns)
    valid_df = records.where(column(key).isNotNull())
    rejected_df = records.where(column(key).isNull())
    precedence_cols = [F.col(field) for field in FILE_ORDER if may_be_late]
    writes = [
        lambda: merge(
            change,
            name,
            valid_df,
            valid_df.select(column(key)),
            precedence_cols,
            last_by=FILE_ORDER,
        )
    ]
    if n_rejected := metrics["n_processed"] - metrics["n_keyed"]:
        writes.append(
            lambda: merge(
                change,
                rejects_table_name(name),
                rejected_df,
                rejected_df.select("file_id", "rec_no"),
            )
        )
    change.create(rejects_table_name(name), dict(records.dtypes))
    run_concurrently(change.spark, *writes)
    return LoadResult(metrics["n_processed"], n_rejected)


def refresh_from_latest_files(
    files: DbfFiles, staging: Store, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Overwrite a table with the non-deleted records from each site's latest readable file, and return it."""
    candidates_df = files.readable().select(*LINEAGE_COLUMNS)
    latest_df = materialize(
        keep_last(candidates_df, ["site_id"], ["uploaded_at", "file_id"])
    )
    return staging.save(
        name, read_typed_rows(files.among(latest_df), columns, LINEAGE_COLUMNS)
    )


def find_deleted_keys(files: DbfFiles, key: str) -> DataFrame:
    """Return keys deleted in the legacy system: those whose latest record in file order is marked as deleted."""
    records = read_typed_rows(files, {key: "bigint"}, with_deleted=True)
    return get_latest_rows(records, key, FILE_ORDER).where("is_deleted").select(key)


def log_scores(files: DbfFiles, run: Run) -> None:
    """Log every file's normalization score, and record each table's worst score as an issue."""
    run.record(
        "file_scores",
        score_files(files).select(
            "file_id", "table_name", "n_rows", "score", "details"
        ),
    )
    worst_scores = keep_last(
        run.entries("file_scores"), ["table_name"], ["score", "n_rows", "file_id"]
    ).collect()
    run.record_rows(
        "issues",
        (
            (row.table_name, SCORE_ISSUE, row.score, row.details, utc_now_iso())
            for row in worst_scores
        ),
    )


def _widen_to_stored_types(
    columns: Mapping[str, str], staging: Store, name: str
) -> dict[str, str]:
    """Return the declared schema with numeric columns set to their stored types, as widened by earlier loads."""
    stored_types = staging.tables[name].columns if name in staging else {}
    numeric_types = {
        col_name: type_
        for col_name, type_ in stored_types.items()
        if digits(type_) and digits(columns.get(col_name, ""))
    }
    return {**columns, **numeric_types}


def _downcast_to_stored_types(
    records: DataFrame, stored_types: Mapping[str, str]
) -> DataFrame:
    """Downcast each numeric column to its stored type if all values fit, regardless of the precision in the headers."""
    lossy_count_exprs = {
        name: F.count_if(is_lossy_cast(column(name), type_, stored_types[name]))
        for name, type_ in records.dtypes
        if digits(type_)
        and digits(stored_types.get(name, ""))
        and wider_type(type_, stored_types[name]) != stored_types[name]
    }
    lossy_counts = (
        records.agg(*lossy_count_exprs.values()).first() if lossy_count_exprs else ()
    )
    return records.withColumns(
        {
            name: column(name).cast(stored_types[name])
            for name, n in zip(lossy_count_exprs, lossy_counts)
            if not n
        }
    )
