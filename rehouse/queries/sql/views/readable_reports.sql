-- recency is 1 for a site's latest readable report.
SELECT report_id, site_id, saved_at,
       row_number() OVER (PARTITION BY site_id ORDER BY saved_at DESC, report_id DESC) AS recency,
       report.start_time,
       coalesce([
           {'table_name': entry.key, 'n_rows': coalesce(entry.value.rows, 0),
            'status': coalesce(entry.value.status, 'OK')}
           FOR entry IN map_entries(report.migration_stats) IF entry.value IS NOT NULL
       ], []) AS loads,
       coalesce(report.errors, []) AS errors,
       coalesce(report.data_quality_issues, []) AS issues
FROM (
    SELECT *, from_json(CASE WHEN json_valid(body) THEN body END, '{
        "start_time": "VARCHAR",
        "migration_stats": "MAP(VARCHAR, STRUCT(rows BIGINT, status VARCHAR))",
        "errors": [{"context": "VARCHAR", "error": "VARCHAR", "time": "VARCHAR"}],
        "data_quality_issues": [{"table": "VARCHAR", "type": "VARCHAR", "details": "VARCHAR"}]}') AS report
    FROM run_reports
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
