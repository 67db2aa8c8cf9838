"""Jobs that inspect, read, convert and export the legacy files uploaded by each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.operators import inspection
from rehouse.operators.joins import flag_matches
from rehouse.plans.intake import accept_uploads, convert_dumps
from rehouse.plans.sql_export import export_script, build_create_statements
from rehouse.queries.workspace import new_store, unpack_uploads
from rehouse.sources.dbf_rows import read_dbf, decode_text_columns, read_typed_rows
from rehouse.sources.folders import file_path, bucketed_path
from rehouse.sources.hex_dumps import dumps_to_dbf_files, read_dump_folder
from rehouse.sources.tables import read_table, read_uploaded_files
from rehouse.standard import DATA_COLUMNS
from rehouse.storage.files import write_files
from rehouse.storage.scratch import materialize, new_persistent_path

# Legacy fields can hold larger amounts than the staging schema allows.
ORDER_COLUMNS = DATA_COLUMNS["orders"] | {"amount": "decimal(18,2)"}
PRODUCT_COLUMNS = DATA_COLUMNS["products"] | {"price": "decimal(18,2)"}


def dbf_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog uploaded files, identifying tables, corrupt files and duplicate uploads from the same site."""
    return inspection.build_inventory(read_table(spark, data_dir, "dbf_files"))


def dbf_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in each file's header with their corresponding SQL types."""
    return inspection.field_schemas(read_uploaded_files(spark, data_dir))


def dbf_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's declared and actual record counts to detect truncation."""
    return inspection.reconcile_counts(read_uploaded_files(spark, data_dir))


def dbf_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column definitions that differ across files of the same table."""
    return inspection.detect_schema_drift(read_uploaded_files(spark, data_dir))


def dbf_decode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all values in non-deleted records as strings, regardless of file layout."""
    return inspection.decode_values(read_uploaded_files(spark, data_dir))


def dbf_malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed numeric, date and logical values with their leniently decoded results."""
    return inspection.find_malformed_values(read_uploaded_files(spark, data_dir))


def inspect_legacy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's row count and a preview of its first five rows."""
    return inspection.preview(read_uploaded_files(spark, data_dir))


def dbf_read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order files in a directory tree into one typed DataFrame, with each row's file and record number."""
    root = unpack_uploads(spark, data_dir)
    columns = ORDER_COLUMNS | {"paid": "boolean"}
    return read_dbf(
        spark,
        root,
        "orders",
        columns,
        broken_files_to=new_persistent_path(spark, "broken-files"),
    ).drop("path")


def dbf_read_code_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode customers using each file's code page; ``recovered`` flags rows where this restored accented characters."""
    return decode_text_columns(
        read_uploaded_files(spark, data_dir).of_table("customers"),
        "cust_id",
        ["name", "city"],
    )


def dbf_deleted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return soft-deleted orders, flagging those whose ID also appears in a non-deleted record in any file."""
    files = read_uploaded_files(spark, data_dir).of_table("orders")
    deleted_df = materialize(
        read_typed_rows(files, ORDER_COLUMNS, ["file_id"], with_deleted=True).where(
            "is_deleted"
        )
    )
    live_ids_df = read_typed_rows(files, {"order_id": "bigint"}, []).select("order_id")
    flagged_df = flag_matches(deleted_df, "order_id", live_ids_df, "live_elsewhere")
    return flagged_df.select("file_id", "rec_no", *ORDER_COLUMNS, "live_elsewhere")


def hex_read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed product rows directly from hex dumps, skipping invalid or unreadable dumps."""
    dumps_df = read_table(spark, data_dir, "hex_dumps").withColumnRenamed(
        "dump_id", "file_id"
    )
    products_df = read_typed_rows(
        dumps_to_dbf_files(dumps_df).of_table("products"), PRODUCT_COLUMNS, ["file_id"]
    )
    return products_df.withColumnRenamed("file_id", "dump_id")


def convert_hex_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a directory of hex dumps to binary DBF files and return each dump's outcome, size and digest."""
    source_dir = new_persistent_path(spark, "hex-dumps")
    dumps_df = read_table(spark, data_dir, "hex_dumps")
    write_files(
        dumps_df,
        source_dir,
        bucketed_path("dump_id", file_path("dump_id", "file_name")),
        F.col("hex_text"),
    )
    converted_df = convert_dumps(
        read_dump_folder(spark, source_dir), new_persistent_path(spark, "converted")
    )
    return converted_df.withColumnsRenamed(
        {"file_id": "dump_id", "file_name": "dbf_name"}
    )


def replace_site_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each site's source directory with the DBF files from its latest upload and return the accepted files."""
    return accept_uploads(
        read_table(spark, data_dir, "dbf_files"), new_store(spark, "landing")
    ).drop("path")


def export_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all legacy tables as a SQL script and return its INSERT statements."""
    inserts_df = export_script(
        read_uploaded_files(spark, data_dir),
        new_persistent_path(spark, "sql-script"),
        database="staging",
    )
    return inserts_df.select("file_id", "batch_no", "table_name", "n_rows", "statement")


def staging_table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one CREATE TABLE statement per legacy table, with a schema wide enough for all of its files."""
    return build_create_statements(read_uploaded_files(spark, data_dir))
