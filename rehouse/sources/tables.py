"""Read the warehouse's input tables, each a ``<name>.parquet`` file or directory in a shared data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rehouse.functions.sql_text import to_ddl
from rehouse.sources.dbf import DbfFiles
from rehouse.standard import DATA_COLUMNS
from rehouse.storage.paths import Folder

# Load metadata columns of the staging tables. Rows with the same rec_seq are duplicates of one record.
LOAD_COLUMNS = {"rec_seq": "bigint", "site_id": "bigint", "loaded_at": "timestamp_ntz"}

SCHEMAS = {
    **{
        f"stg_{name}": to_ddl(LOAD_COLUMNS | columns)
        for name, columns in DATA_COLUMNS.items()
    },
    **dict.fromkeys(
        ("dbf_files", "dbf_altered_files"),
        "file_id bigint, upload_id bigint, site_id bigint, file_name string, uploaded_at timestamp_ntz, content binary",
    ),
    "hex_dumps": "dump_id bigint, file_name string, hex_text string",
    "run_reports": "report_id bigint, site_id bigint, saved_at timestamp_ntz, body string",
    "app_users": "row_no bigint, user_id bigint, username string, email string, age int, created_at timestamp_ntz",
    "migration_files": "file_name string, sql_text string",
    "schema_versions": (
        "site_id bigint, version string, applied_at timestamp_ntz, description string, rollback_sql string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table as a stream that ingests new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # A streaming source path must be a directory or a glob, so pass a single file as a glob that matches only itself.
    basename = f"{name}.parquet"
    pattern = (
        basename
        if Folder(spark, data_dir).is_folder(basename)
        else "{" + basename + "}"
    )
    return reader.parquet(f"{data_dir}/{pattern}")


def staging(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a staging table, including duplicates. ``name`` omits the ``stg_`` prefix."""
    return read_table(spark, data_dir, f"stg_{name}")


def read_staging_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a staging table and deduplicate its rows."""
    return staging(spark, data_dir, name).distinct()


def read_staging_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = DATA_COLUMNS
) -> dict[str, DataFrame]:
    return {name: staging(spark, data_dir, name) for name in names}


def read_staging_data(
    spark: SparkSession, data_dir: str, names: Iterable[str] = DATA_COLUMNS
) -> dict[str, DataFrame]:
    """Read staging tables without their load metadata columns."""
    return {name: staging(spark, data_dir, name).drop(*LOAD_COLUMNS) for name in names}


def read_uploaded_files(spark: SparkSession, data_dir: str) -> DbfFiles:
    return DbfFiles.from_frame(read_table(spark, data_dir, "dbf_files"))
