"""Write JSON run reports and audit texts."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehouse.functions.sql_text import literal
from rehouse.operators.frames import (
    repartition_for_compute,
    union_with_label,
    union_all,
)
from rehouse.operators.keys import keep_last
from rehouse.operators.reports import RUN_STATUS, build_audit_texts
from rehouse.plans.loading import BROKEN_FILE_PREFIX, LOAD_CONTEXT_PREFIX, LOADED_STATUS
from rehouse.plans.quality import DUPLICATE_DETAILS, DUPLICATE_ISSUE
from rehouse.plans.run_log import Run
from rehouse.sources.folders import bucketed_path
from rehouse.sources.run_reports import SCORE_ISSUE, parse_reports, report_to_json
from rehouse.storage.files import write_files
from rehouse.storage.paths import Folder
from rehouse.storage.scratch import materialize_with_count
from rehouse.storage.store import utc_now_iso

log = logging.getLogger(__name__)

_AUDIT_TEXT_SQL = r"concat(array_join(lines, '\n'), '\n')"


class PublishedReport(NamedTuple):
    report_path: str
    audit_text: str


def publish_run(run: Run, output_dir: str) -> PublishedReport:
    """Write a JSON report and audit text covering everything the run has logged so far to ``output_dir``.

    The report has one entry per table and check; row-level issues stay in the run log. Files are never overwritten,
    so subsequent reports for a run are numbered: ``run-000001.json``, then ``run-000001.2.json``.
    """
    sections = {
        "loads": run.entries("loads")
        .where(F.col("status") == LOADED_STATUS)
        .selectExpr("time", "table_name", "n_processed AS n_rows", "status"),
        "errors": run.entries("errors").select("time", "context", "error"),
        "issues": run.entries("issues").select(
            "time", "table_name", "issue_type", "details"
        ),
        "normalized": keep_last(
            run.entries("normalized"), ["table_name"], ["time"]
        ).drop("time"),
    }
    entries_df = union_all(
        (df.select(F.struct("*").alias(name)) for name, df in sections.items()),
        fill_missing=True,
    )
    report_df = entries_df.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in sections)
    )
    report_df = report_df.withColumns(
        {"start_time": F.lit(run.start_time), "end_time": F.lit(utc_now_iso())}
    )
    report_json = report_df.select(report_to_json()).first()[0]
    json_df = run.spark.range(1).select(
        F.lit(run.run_id).alias("report_id"), F.lit(report_json).alias("body")
    )
    audit_text = (
        build_audit_texts(parse_reports(json_df)).selectExpr(_AUDIT_TEXT_SQL).first()[0]
    )
    folder = Folder(run.spark, output_dir)
    candidate_names = (
        f"run-{run.run_id:06d}" + f".{version}" * (version > 1)
        for version in itertools.count(1)
    )
    name = next(name for name in candidate_names if not folder.exists(f"{name}.json"))
    folder.publish_text(f"{name}.json", report_json)
    folder.publish_text(f"{name}.txt", audit_text)
    return PublishedReport(f"{folder.uri}/{name}.json", audit_text)


def summarize_tables(reports_df: DataFrame) -> DataFrame:
    """Summarize parsed rehouse reports, with one row per report and table that was loaded or had corrupt files.

    ``n_broken`` counts file-level errors, ``issues`` lists data quality issues, and ``n_normalized`` is the row
    count of the table ``<name>_norm``, if it exists.
    """
    is_file_error = f"startswith(it.context, '{LOAD_CONTEXT_PREFIX}') AND startswith(it.error, '{BROKEN_FILE_PREFIX}')"
    error_tables_sql = f"transform(filter(errors, it -> {is_file_error}), it -> substring(it.context, {len(LOAD_CONTEXT_PREFIX) + 1}))"
    issues_sql = f"filter(issues, it -> it.table_name = name AND it.issue_type != '{SCORE_ISSUE}')"
    return (
        reports_df.selectExpr("*", f"{error_tables_sql} AS broken")
        .selectExpr("*", "explode(array_union(loads.table_name, broken)) AS name")
        .selectExpr(
            "report_id",
            "name AS table_name",
            "coalesce(get(filter(loads, it -> it.table_name = name), 0).n_rows, 0) AS n_rows",
            "bigint(size(filter(broken, it -> it = name))) AS n_broken",
            f"exists(issues, it -> it.table_name = name AND it.issue_type = '{SCORE_ISSUE}') AS scored",
            f"array_join(sort_array(transform({issues_sql}, it -> it.issue_type || ': ' || it.details)), '; ') AS issues",
            f"{RUN_STATUS} AS run_status",
            "get(filter(normalized, it -> it.table_name = name || '_norm'), 0).n_rows AS n_normalized",
        )
    )


def write_audit_texts(reports_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one audit text file per report with a parseable JSON ``body``, and return each one's ``lines``."""
    audit_df, n_readable = materialize_with_count(
        build_audit_texts(parse_reports(reports_df))
    )
    if n_unreadable := reports_df.count() - n_readable:
        log.warning("%d run reports are unreadable and get no audit text", n_unreadable)
    path = bucketed_path("report_id", F.expr("concat('audit-', report_id, '.txt')"))
    write_files(audit_df, output_dir, path, F.expr(_AUDIT_TEXT_SQL))
    return audit_df


def write_site_reports(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write one JSON run report per site with per-table row and duplicate key counts, and return the paths."""
    start_time = utc_now_iso()
    metrics_df = union_with_label(
        {
            name: df.groupBy("site_id", keys[name])
            .agg(F.count("*").alias("n"))
            .groupBy("site_id")
            .agg(F.expr("sum(n) AS n_rows"), F.expr("count_if(n > 1) AS n_duplicated"))
            for name, df in tables.items()
        }
    )
    load_sql = f"struct(table_name, n_rows, '{LOADED_STATUS}' AS status, {literal(start_time)} AS time)"
    details_sql = f"format_string('{DUPLICATE_DETAILS}', n_duplicated) AS details"
    issue_sql = f"IF(n_duplicated > 0, struct(table_name, '{DUPLICATE_ISSUE}' AS issue_type, {details_sql}), NULL)"
    reports_df = metrics_df.groupBy("site_id").agg(
        F.expr(f"sort_array(collect_list({load_sql})) AS loads"),
        F.expr(f"sort_array(collect_list({issue_sql})) AS issues"),
    )
    empty_sections = {"errors": F.array(), "normalized": F.slice("loads", 1, 0)}
    reports_df = reports_df.withColumns(
        {
            **empty_sections,
            "start_time": F.lit(start_time),
            "end_time": F.lit(utc_now_iso()),
        }
    )
    path = F.expr("concat('site=', site_id, '/run_report.json')")
    return write_files(
        repartition_for_compute(reports_df, "site_id"),
        output_dir,
        path,
        report_to_json(),
    )
