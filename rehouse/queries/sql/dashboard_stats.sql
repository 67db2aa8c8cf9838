SELECT site_id, report_id, start_time, coalesce(labels, '') AS labels, coalesce(row_counts, '') AS row_counts,
       coalesce(total_rows, 0)::BIGINT AS total_rows, coalesce(len(errors), 0) AS n_errors,
       coalesce(len(issues), 0) AS n_issues,
       CASE WHEN len(errors) = 0 THEN 'SUCCESS' WHEN len(errors) > 0 THEN 'COMPLETED WITH ERRORS' END AS status
FROM (SELECT DISTINCT site_id FROM run_reports)
LEFT JOIN (SELECT * FROM readable_reports WHERE recency = 1) USING (site_id)
LEFT JOIN (
    SELECT report_id, string_agg(table_name, ',' ORDER BY table_name) AS labels,
           string_agg(n_rows::VARCHAR, ',' ORDER BY table_name) AS row_counts, sum(n_rows) AS total_rows
    FROM reported_loads GROUP BY report_id
) USING (report_id)
