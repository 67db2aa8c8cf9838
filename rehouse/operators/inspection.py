"""Inspect DBF files before migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rehouse.functions.dbf_values import ascii_text, is_well_formed, value_text
from rehouse.functions.target_sql import default_sql_type, safe_type
from rehouse.operators.joins import lookup_join
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.dbf_rows import transform_fields_sql, explode_field_values
from rehouse.storage.scratch import materialize

PREVIEW_ROWS = 5


def build_inventory(uploads_df: DataFrame) -> DataFrame:
    """Return the status and header metadata of each uploaded file.

    For a duplicate, ``copy_of`` identifies the site's first file with the same content. Contents are compared by
    SHA-256 digest, so the bytes are read once and never shuffled.
    """
    catalog_df = DbfFiles.from_frame(
        uploads_df.selectExpr("*", "unhex(sha2(content, 256)) AS digest")
    ).catalog()
    header_exprs = {
        name: name for name in ("version_byte", "header_length", "record_length")
    } | {"n_fields": "size(fields)"}
    header_cols = [
        f"IF(status = 'readable', {expr}, NULL) AS {name}"
        for name, expr in header_exprs.items()
    ]
    dedup_keys = ["site_id", "digest"]
    files_df = materialize(
        catalog_df.selectExpr(
            *dedup_keys, "file_id", "status", "table_name", "n_bytes", *header_cols
        )
    )
    originals_df = (
        files_df.groupBy(dedup_keys)
        .agg(F.expr("IF(count(*) > 1, min(file_id), NULL) AS original"))
        .dropna()
    )
    return lookup_join(files_df, originals_df, dedup_keys).selectExpr(
        "* EXCEPT (site_id, digest, original)", "nullif(original, file_id) AS copy_of"
    )


def field_schemas(files: DbfFiles) -> DataFrame:
    """Return each readable file's fields, with the default ``sql_type`` and a ``safe_type`` for long integers."""
    return files.fields().selectExpr(
        "file_id",
        "field_no",
        "field_name",
        "type_letter",
        "field_length",
        "decimals",
        "byte_offset",
        f"{default_sql_type()} AS sql_type",
        f"{safe_type()} AS safe_type",
    )


def reconcile_counts(files: DbfFiles) -> DataFrame:
    """Compare declared and actual record counts per readable file. ``status`` is ok, count_mismatch or truncated."""
    return files.record_counts().selectExpr(
        "file_id",
        "table_name",
        "n_declared",
        "n_records",
        "n_records - n_live AS n_deleted",
        "n_live",
        "length(leftover) AS leftover_bytes",
        """CASE WHEN leftover NOT IN (X'', X'1A') THEN 'truncated'
            WHEN n_declared != n_records THEN 'count_mismatch' ELSE 'ok' END AS status""",
    )


def detect_schema_drift(files: DbfFiles) -> DataFrame:
    """Summarize each distinct column definition across a table's files.

    Includes its file count, first and last seen dates, the number of files missing the column, and type conflicts.
    """
    definition_cols = [
        "table_name",
        "field_name",
        "type_letter",
        "field_length",
        "decimals",
    ]
    # Append an all-null sentinel field to each file to count the table's files in the same pass.
    counts_df = (
        files.readable()
        .selectExpr(
            "table_name",
            "CAST(uploaded_at AS date) AS day",
            "inline(concat(columns, array(NULL)))",
        )
        .groupBy(*definition_cols)
        .agg(
            F.count("*").alias("n_files"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
    table_window = Window.partitionBy("table_name")
    field_window = Window.partitionBy("table_name", "field_name")
    return counts_df.select(
        "*",
        (
            F.max("n_files").over(table_window) - F.sum("n_files").over(field_window)
        ).alias("n_files_without"),
        (
            F.min("type_letter").over(field_window)
            != F.max("type_letter").over(field_window)
        ).alias("type_conflict"),
    ).where("field_name IS NOT NULL")


def decode_values(files: DbfFiles) -> DataFrame:
    """Decode non-deleted records to text, with one row per record and field regardless of the file's schema."""
    records_df = files.records("file_id", "columns").where("NOT is_deleted")
    return explode_field_values(records_df).select(
        "file_id", "rec_no", "field.field_name", "value_text"
    )


def find_malformed_values(files: DbfFiles) -> DataFrame:
    """Return malformed numeric, date and logical values in non-deleted records, each with its ``salvaged`` value."""
    checked_fields_sql = (
        "filter(columns, field -> field.type_letter IN ('N', 'D', 'L')) AS columns"
    )
    descriptor_cols = "field.type_letter", "field.decimals"
    finding_sql = f"struct({ascii_text('entry')} AS raw_text, {value_text('entry', *descriptor_cols)} AS salvaged)"
    # Filter with a generator: a pushed-down predicate would re-extract the entry at every reference.
    generator_sql = f"inline(IF({is_well_formed('entry', *descriptor_cols)}, NULL, array({finding_sql})))"
    values_df = explode_field_values(
        files.records("file_id", checked_fields_sql).where("NOT is_deleted")
    )
    return values_df.selectExpr(
        "file_id", "rec_no", "field.field_name", "field.type_letter", generator_sql
    )


def preview(files: DbfFiles, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` non-deleted records of each readable file as text, with its ``total_rows``.

    An empty file yields a single row with ``preview_no`` 0.
    """
    pairs_sql = f"zip_with(columns.field_name, {transform_fields_sql()}, (name, value) -> name || '=' || coalesce(value, 'NULL'))"
    return files.numbered_records(
        "file_id", "table_name", "columns", first=n_rows
    ).selectExpr(
        "file_id",
        "CAST(live_no AS int) AS preview_no",
        "table_name",
        "n_live AS total_rows",
        "rec_no",
        f"IF(live_no > 0, array_join({pairs_sql}, '; '), NULL) AS row_text",
    )
