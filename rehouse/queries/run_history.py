"""Jobs that write run reports and summarize each site's run history from saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rehouse.operators import reports
from rehouse.plans.reporting import write_audit_texts, write_site_reports
from rehouse.sources.run_reports import parse_reports, read_report_folder
from rehouse.sources.tables import read_table, read_staging_tables
from rehouse.standard import KEYS
from rehouse.storage.scratch import new_persistent_path


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text audit report for each readable run report, and return one row per line of text."""
    audits_df = write_audit_texts(
        read_table(spark, data_dir, "run_reports"), new_persistent_path(spark, "audits")
    )
    lines_df = audits_df.selectExpr("report_id", "posexplode(lines) AS (place, line)")
    return lines_df.selectExpr("report_id", "place + 1 AS line_no", "line")


def write_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON run report of staged row counts and duplicate keys per site, then read the reports back."""
    report_dir = new_persistent_path(spark, "run-reports")
    write_site_reports(read_staging_tables(spark, data_dir, KEYS), KEYS, report_dir)
    loads_df = parse_reports(read_report_folder(spark, report_dir)).selectExpr(
        "site_id", "issues", "inline(loads)"
    )
    details_sql = "get(filter(issues, issue -> issue.table_name = table_name), 0).details AS details"
    return loads_df.selectExpr("site_id", "table_name", "n_rows", "status", details_sql)


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics for each site's latest run: tables, rows, errors, issues and status."""
    return reports.build_site_dashboards(_read_run_reports(spark, data_dir))


def latest_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and status of the latest load for each site and table."""
    return reports.get_latest_loads(_read_run_reports(spark, data_dir))


def score_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalization scores logged in run reports, with their dashboard badges."""
    return reports.score_badges(_read_run_reports(spark, data_dir))


def issue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per site and issue, showing when it was first and last seen and whether it is still open."""
    return reports.issue_history(_read_run_reports(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distinct errors across all runs by step and month."""
    return reports.error_summary(_read_run_reports(spark, data_dir))


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's row counts with the site's previous run to detect truncated or duplicated loads."""
    return reports.row_count_drift(_read_run_reports(spark, data_dir))


def _read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reports(read_table(spark, data_dir, "run_reports"))
