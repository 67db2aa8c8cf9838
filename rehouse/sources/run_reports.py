"""Parse and serialize JSON run reports: a migration run's load statistics, errors and data quality issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehouse.sources.folders import read_text_files

# String fields are read as variants, because the string type would silently accept numbers and objects too.
REPORT_SCHEMA = """struct<
    start_time: variant,
    end_time: variant,
    migration_stats: map<string, struct<rows: bigint, status: variant, timestamp: variant>>,
    normalization_stats: map<string, variant>,
    errors: array<struct<context: variant, error: variant, time: variant>>,
    data_quality_issues: array<struct<table: variant, type: variant, details: variant>>>"""

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

DEFAULT_STATUS = "OK"
SCORE_ISSUE = "NDS_SCORE"


def read_report_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``.json`` files under ``root`` with the schema expected by :func:`parse_reports`."""
    documents_df = read_text_files(spark, root, ".json")
    return documents_df.selectExpr(
        "file_id AS report_id", "site_id", "uploaded_at AS saved_at", "text AS body"
    )


def parse_reports(reports_df: DataFrame) -> DataFrame:
    """Replace ``body``, a single-line or multiline JSON document, with its parsed columns.

    The columns are ``is_readable`` (the body is a single object matching the schema), ``start_time``, ``end_time`` and
    the arrays ``loads`` (table_name, n_rows, status), ``normalized`` (table_name, n_rows), ``errors`` (context, error,
    time) and ``issues`` (table_name, issue_type, details), in document order. Any JSON field may be missing or null.
    """
    # The parser ignores anything after the first value, so wrap the body in two sentinels that must parse intact.
    # The sentinels contain the body's hash, so a body cannot spoof them.
    digest = "string(xxhash64(body))"
    sentinel = f"""concat('{{"start_time": "', {digest}, '"}}')"""
    envelope = F.expr(
        f"""concat('{{"values": [', {sentinel}, ',', body, ',', {sentinel}, ']}}')"""
    )
    parsed = F.from_json(
        envelope, f"values array<{REPORT_SCHEMA}>, fault string", STRICT_JSON_OPTIONS
    )
    sentinels_match = " AND ".join(
        f"string(get(values, {index}).start_time) = {digest}" for index in (0, 2)
    )
    parsed_df = reports_df.select("*", F.inline(F.array(parsed))).selectExpr(
        "* EXCEPT (body, values, fault)",
        f"IF(fault IS NULL AND {sentinels_match}, values[1], NULL) AS report",
    )

    is_readable = f"""(report IS NOT NULL
        AND {_all_strings_sql("array(report)", "start_time", "end_time")}
        AND {_all_strings_sql("map_values(report.migration_stats)", "status", "timestamp")}
        AND {_all_strings_sql("report.errors", "context", "error", "time")}
        AND {_all_strings_sql("report.data_quality_issues", "table", "type", "details")}) IS TRUE"""
    last_entry = "element_at(filter(map_entries(report.migration_stats), entry -> entry.key = name), -1)"
    deduplicated_entries = f"transform(array_distinct(map_keys(report.migration_stats)), name -> {last_entry})"
    loads = f"""transform(filter({deduplicated_entries}, it -> it.value IS NOT NULL),
        it -> struct(it.key AS table_name, coalesce(it.value.rows, 0) AS n_rows,
            coalesce(string(it.value.status), '{DEFAULT_STATUS}') AS status))"""
    normalized = """transform(map_entries(report.normalization_stats),
        it -> struct(it.key AS table_name, try_variant_get(it.value, '$.rows', 'bigint') AS n_rows))"""
    errors = """transform(report.errors,
        it -> struct(string(it.context) AS context, string(it.error) AS error, string(it.time) AS time))"""
    issues = """transform(report.data_quality_issues,
        it -> struct(string(it.table) AS table_name, string(it.type) AS issue_type, string(it.details) AS details))"""
    return parsed_df.selectExpr(
        "* EXCEPT (report)",
        f"{is_readable} AS is_readable",
        "string(report.start_time) AS start_time",
        "string(report.end_time) AS end_time",
        f"coalesce({loads}, array()) AS loads",
        f"coalesce({normalized}, array()) AS normalized",
        f"coalesce({errors}, array()) AS errors",
        f"coalesce({issues}, array()) AS issues",
    )


def report_to_json() -> Column:
    """Serialize a row with the columns of :func:`parse_reports` to JSON. Each load must also have a ``time`` field."""
    load_entry = "struct(it.table_name, struct(it.n_rows AS rows, it.status, it.time AS timestamp))"
    row_count_entry = "struct(it.table_name, struct(it.n_rows AS rows))"
    issue_entry = "struct(it.table_name AS table, it.issue_type AS type, it.details)"
    document = F.struct(
        "start_time",
        F.expr(f"map_from_entries(transform(loads, it -> {load_entry}))").alias(
            "migration_stats"
        ),
        F.expr(
            f"map_from_entries(transform(normalized, it -> {row_count_entry}))"
        ).alias("normalization_stats"),
        "errors",
        F.expr(f"transform(issues, it -> {issue_entry})").alias("data_quality_issues"),
        "end_time",
    )
    return F.to_json(document, {"pretty": "true"})


def _all_strings_sql(array_expr: str, *fields: str) -> str:
    has_invalid_type = " OR ".join(
        f"schema_of_variant(it.{field}) NOT IN ('STRING', 'VOID')" for field in fields
    )
    return f"(exists({array_expr}, it -> {has_invalid_type}) IS NOT TRUE)"
