SELECT site_id, table_name, report_id, n_rows, status, count(*) OVER same_table AS n_reports, recency > 1 AS is_stale
FROM reported_loads
WINDOW same_table AS (PARTITION BY site_id, table_name)
QUALIFY recency = min(recency) OVER same_table
