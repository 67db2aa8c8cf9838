SELECT report_id, site_id, recency, start_time, unnest(loads, recursive := true)
FROM readable_reports
