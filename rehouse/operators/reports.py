"""Build metrics, histories and audit texts from parsed run reports.

All functions take the output of :func:`rehouse.sources.run_reports.parse_reports`, with ``report_id``, ``site_id``
and ``saved_at``. A site's latest report has the greatest ``saved_at``, with ties broken by ``report_id``. It is always
found by aggregation; window functions run only on rows already reduced to one per site and table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rehouse.functions.conditions import most_frequent
from rehouse.functions.sql_text import upper_case
from rehouse.operators.keys import keep_last
from rehouse.operators.ordering import with_previous
from rehouse.operators.scoring import badge
from rehouse.sources.run_reports import SCORE_ISSUE

REPORT_ORDER = ("saved_at", "report_id")

# Fixed messages used in dashboards and audit texts.
RUN_STATUS = "IF(size(errors) = 0, 'SUCCESS', 'COMPLETED WITH ERRORS')"
NO_ISSUES_LINE = "[PASS] No data quality issues found."


def build_audit_texts(reports_df: DataFrame) -> DataFrame:
    """Build the audit text ``lines`` of each readable report: summary, row counts per table, then issues in Latin-1."""
    load_line_sql = (
        r"concat_ws(' | ', it.table_name, it.n_rows, replace(it.status, '✅', '[OK]'))"
    )
    issue_line_sql = f"concat_ws('', '[', {upper_case('it.table_name')}, '] ', it.issue_type, ': ', it.details)"
    lines_sql = rf"""concat(
        array(concat('Execution Date: ', coalesce(start_time, 'N/A')), concat('Status: ', {RUN_STATUS})),
        transform(loads, it -> {load_line_sql}),
        IF(size(issues) = 0, array('{NO_ISSUES_LINE}'),
            transform(issues, it -> regexp_replace({issue_line_sql}, r'[^\x00-\xFF]', '?'))))"""
    return reports_df.where("is_readable").selectExpr(
        "report_id", f"{lines_sql} AS lines"
    )


def build_site_dashboards(reports_df: DataFrame) -> DataFrame:
    """Return metrics from each site's latest readable report. Sites without one get empty metrics and a null status."""
    metrics_df = reports_df.selectExpr(
        "*", "IF(is_readable, sort_array(loads), array()) AS by_name"
    ).selectExpr(
        "site_id",
        "is_readable",
        "saved_at",
        "IF(is_readable, report_id, NULL) AS report_id",
        "IF(is_readable, start_time, NULL) AS start_time",
        "array_join(by_name.table_name, ',') AS labels",
        "array_join(CAST(by_name.n_rows AS array<string>), ',') AS row_counts",
        "aggregate(by_name.n_rows, 0L, (total, n) -> try_add(total, n)) AS total_rows",
        "IF(is_readable, size(errors), 0L) AS n_errors",
        "IF(is_readable, size(issues), 0L) AS n_issues",
        f"IF(is_readable, {RUN_STATUS}, NULL) AS status",
    )
    return keep_last(metrics_df, ["site_id"], ["is_readable", *REPORT_ORDER]).drop(
        "is_readable", "saved_at"
    )


def get_latest_loads(reports_df: DataFrame) -> DataFrame:
    """Return the latest load per site and table. ``is_stale`` is true if a later report omits the table."""
    table_loads_df = (
        _explode_with_sentinel(reports_df, "loads")
        .groupBy("site_id", "table_name")
        .agg(
            F.max(F.struct("saved", "n_rows", "status")).alias("last"),
            F.count("*").alias("n_reports"),
        )
    )
    return (
        _with_is_latest(table_loads_df)
        .where("table_name IS NOT NULL")
        .withColumn("is_stale", ~F.col("is_latest"))
        .select(
            "site_id",
            "table_name",
            "last.saved.report_id",
            "last.n_rows",
            "last.status",
            "n_reports",
            "is_stale",
        )
    )


def issue_history(reports_df: DataFrame) -> DataFrame:
    """Summarize non-score issues per site, table and type. ``is_open`` flags those in the site's latest report."""
    issue_keys = ["site_id", "table_name", "issue_type"]
    per_report_df = (
        _explode_with_sentinel(reports_df, "issues")
        .where(f"issue_type IS DISTINCT FROM '{SCORE_ISSUE}'")
        .groupBy(*issue_keys, "saved")
        .agg(
            F.count("*").alias("n_entries"),
            F.max_by("details", "place").alias("details"),
        )
    )
    per_issue_df = per_report_df.groupBy(*issue_keys).agg(
        F.sum("n_entries").alias("n_entries"),
        F.count("*").alias("n_reports"),
        F.min("saved.saved_at").cast("date").alias("first_seen"),
        F.max("saved.saved_at").cast("date").alias("last_seen"),
        F.max(F.struct("saved", "details")).alias("last"),
    )
    return (
        _with_is_latest(per_issue_df)
        .where("table_name IS NOT NULL AND issue_type IS NOT NULL")
        .selectExpr(
            "* EXCEPT (last, is_latest)",
            "last.details AS last_details",
            "is_latest AS is_open",
        )
    )


def score_badges(reports_df: DataFrame) -> DataFrame:
    """Extract normalization scores from issue details, each with its position in the report's issues and its badge."""
    return (
        reports_df.where("is_readable")
        .selectExpr(
            "report_id", "site_id", "posexplode_outer(issues) AS (place, issue)"
        )
        .where(F.col("issue.issue_type") == SCORE_ISSUE)
        .selectExpr(
            "report_id",
            "place + 1 AS issue_no",
            "site_id",
            "issue.table_name",
            "try_cast(regexp_substr(issue.details, '(?<=Score: )[0-9]+') AS int) AS score",
        )
        .withColumn("label", badge(F.col("score")))
    )


def error_summary(reports_df: DataFrame) -> DataFrame:
    """Summarize errors by context and month first seen, deduplicating them because every save of a run repeats them."""
    errors_df = (
        reports_df.where("is_readable AND size(errors) > 0")
        .selectExpr("site_id", "saved_at", "inline_outer(errors)")
        .fillna("", subset=["context", "error", "time"])
        .groupBy("site_id", "context", "error", "time")
        .agg(F.trunc(F.min("saved_at").cast("date"), "month").alias("error_month"))
    )
    group_cols = ["context", "error_month"]
    grouped_errors = errors_df.groupingSets(
        [[*group_cols, "site_id"], [*group_cols, "error"]],
        *group_cols,
        "site_id",
        "error",
    )
    return (
        grouped_errors.agg(F.count("*").alias("n"))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(IF(error IS NULL, 0, n)) AS n_errors"),
            F.expr("count_if(error IS NULL) AS n_sites"),
            most_frequent(F.col("error"), F.col("n")).alias("top_error"),
        )
    )


def row_count_drift(reports_df: DataFrame) -> DataFrame:
    """Compare each run's row counts per table with the site's previous run. Runs are keyed by site and start time."""
    run_keys = ["site_id", "start_time"]
    run_reports_df = reports_df.where("is_readable AND start_time IS NOT NULL").select(
        *run_keys, *REPORT_ORDER, "loads"
    )
    loads_df = keep_last(run_reports_df, run_keys, REPORT_ORDER).selectExpr(
        *run_keys, "inline(loads)"
    )
    return with_previous(
        loads_df.drop("status"), ["site_id", "table_name"], "start_time"
    ).selectExpr(
        "* EXCEPT (previous)",
        "previous.n_rows AS previous_rows",
        "try_divide(n_rows, previous.n_rows) AS growth",
    )


def aggregate_table_stats(reports_df: DataFrame) -> DataFrame:
    """Return the load count, total rows and issue count per table across the given readable reports."""
    table_entries_sql = """concat(
        transform(loads, it -> struct(it.table_name, 1L AS n_sites, it.n_rows AS total_rows, 0L AS n_issues)),
        transform(issues, it -> struct(it.table_name, 0L AS n_sites, 0L AS total_rows, 1L AS n_issues)))"""
    return (
        reports_df.selectExpr(f"inline({table_entries_sql})")
        .where("table_name IS NOT NULL")
        .groupBy("table_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_sites", "total_rows", "n_issues"))
        )
    )


def _explode_with_sentinel(reports_df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col``, adding an all-null sentinel row per report so each site's latest report can be found."""
    return (
        reports_df.where("is_readable")
        .selectExpr(
            "site_id",
            "struct(saved_at, report_id) AS saved",
            f"posexplode(concat({array_col}, array(NULL)))",
        )
        .selectExpr("site_id", "saved", "pos AS place", "col.*")
    )


def _with_is_latest(summary_df: DataFrame) -> DataFrame:
    last_saved = F.col("last.saved")
    return summary_df.withColumn(
        "is_latest", last_saved == F.max(last_saved).over(Window.partitionBy("site_id"))
    )
