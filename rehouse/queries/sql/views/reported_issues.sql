SELECT report_id, site_id, saved_at, recency, generate_subscripts(issues, 1)::INT AS issue_no, unnest(issues) AS issue
FROM readable_reports
