"""Export legacy tables as a SQL script."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import lower_case, quoted
from rehouse.functions.target_sql import quote_identifier, safe_type, dbf_value_literal
from rehouse.session import run_concurrently
from rehouse.sources.dbf import DbfFiles
from rehouse.sources.dbf_rows import transform_fields_sql
from rehouse.storage.paths import Folder

ROWS_PER_INSERT = 200
# Number of consecutive batches of a file that a single task writes to one numbered partition folder.
BATCHES_PER_SECTION = 1024

# The script only escapes quotes, so MySQL must be configured to treat backslashes as literal characters.
_SESSION_SETUP_SQL = """SET NAMES utf8mb4;
SET SESSION sql_mode = CONCAT_WS(',', NULLIF(@@SESSION.sql_mode, ''), 'NO_BACKSLASH_ESCAPES');
"""


def build_preamble(database: str) -> str:
    """Return the script's setup statements. All other script files must run after them in the same session."""
    return (
        _SESSION_SETUP_SQL
        + "CREATE DATABASE IF NOT EXISTS {0} CHARACTER SET utf8mb4;\nUSE {0};\n".format(
            quoted(database)
        )
    )


def export_script(
    files: DbfFiles,
    output_dir: str,
    database: str,
    rows_per_insert: int = ROWS_PER_INSERT,
) -> DataFrame:
    """Write the script as UTF-8 files to be executed in path order, and return its INSERT statements.

    ``1_database.sql`` comes first, then the part files in ``2_tables`` and ``3_rows``. ``output_dir`` must be a new
    folder.
    """
    folder = Folder(files.spark, output_dir)
    folder.publish_text("1_database.sql", build_preamble(database))
    inserts_df = build_insert_statements(files, rows_per_insert)
    ddl_df = build_create_statements(files).select("statement")
    sorted_df = inserts_df.sortWithinPartitions(
        "section", "file_id", "batch_no"
    ).select("section", "statement")
    run_concurrently(
        files.spark,
        lambda: sorted_df.write.partitionBy("section").text(f"{folder.uri}/3_rows"),
        lambda: ddl_df.write.text(f"{folder.uri}/2_tables"),
    )
    return inserts_df


def build_create_statements(files: DbfFiles) -> DataFrame:
    """Build a CREATE TABLE ``statement`` per table by merging its file schemas. Conflicting types become TEXT."""
    columns_df = (
        files.fields()
        .where("is_column")
        .groupBy("table_name", F.expr(lower_case("field_name")))
        .agg(
            F.expr("min(field_name) AS field_name"),
            F.expr("avg(field_no) AS place"),
            F.expr(
                "IF(min(type_letter) = max(type_letter), min(type_letter), 'M') AS type_letter"
            ),
            F.expr(
                "max(field_length) + max(IF(type_letter = 'N', decimals, 0)) AS field_length"
            ),
            F.expr("max(decimals) AS decimals"),
        )
    )
    line_sql = f"concat('  ', {quote_identifier('field_name')}, ' ', {safe_type()}, ' NULL') AS line"
    column_defs_sql = (
        rf"array_join(sort_array(collect_list(struct(place, {line_sql}))).line, ',\n')"
    )
    statement_sql = rf"concat('CREATE TABLE IF NOT EXISTS ', {quote_identifier('table_name')}, ' (\n', {column_defs_sql}, '\n);')"
    n_columns = F.count("*").cast("int").alias("n_columns")
    return columns_df.groupBy("table_name").agg(
        n_columns, F.expr(statement_sql).alias("statement")
    )


def build_insert_statements(
    files: DbfFiles, rows_per_insert: int = ROWS_PER_INSERT
) -> DataFrame:
    """Batch each file's non-deleted records into INSERTs of up to ``rows_per_insert`` rows, numbered by ``batch_no``.

    The SQL text is shuffled once so that each ``section`` of a file ends up in a single partition.
    """
    col_names_sql = f"array_join(transform(columns, field -> {quote_identifier('field.field_name')}), ', ')"
    insert_prefix = f"concat('INSERT INTO ', {quote_identifier('table_name')}, ' (', {col_names_sql}, ') VALUES')"
    values_sql = transform_fields_sql(
        dbf_value_literal("entry", "field.type_letter", "field.decimals")
    )
    line_sql = rf"concat('\n  (', array_join({values_sql}, ', '), ')')"
    return (
        files.numbered_records("file_id", "table_name", "columns")
        .where("live_no > 0")
        .selectExpr(
            "*", f"CAST((live_no - 1) div {rows_per_insert} + 1 AS int) AS batch_no"
        )
        .selectExpr(
            "*",
            f"lpad(string((batch_no - 1) div {BATCHES_PER_SECTION}), 7, '0') AS section",
        )
        .selectExpr(
            "*",
            f"concat(IF((live_no - 1) % {rows_per_insert} = 0, {insert_prefix}, ','), {line_sql}) AS line",
        )
        .drop("columns", "record", "rec_no", "n_live")
        .repartition("section", "file_id")
        .groupBy("section", "file_id", "batch_no", "table_name")
        .agg(F.expr("sort_array(collect_list(struct(live_no, line))).line AS lines"))
        .selectExpr(
            "* EXCEPT (lines)",
            "size(lines) AS n_rows",
            "concat(array_join(lines, ''), ';') AS statement",
        )
    )
