SELECT site_id, start_time, table_name, n_rows,
       lag(n_rows) OVER (PARTITION BY site_id, table_name ORDER BY start_time) AS previous_rows,
       n_rows / nullif(previous_rows, 0) AS growth
FROM reported_loads
WHERE report_id IN (
    SELECT arg_min(report_id, recency) FROM readable_reports WHERE start_time IS NOT NULL GROUP BY site_id, start_time
)
