SELECT site_id, issue['table'] AS table_name, issue.type AS issue_type, count(*) AS n_entries,
       count(DISTINCT report_id) AS n_reports, min(saved_at)::DATE AS first_seen, max(saved_at)::DATE AS last_seen,
       first(issue.details ORDER BY recency, issue_no DESC) AS last_details, min(recency) = 1 AS is_open
FROM reported_issues
WHERE issue['table'] IS NOT NULL AND issue.type <> 'NDS_SCORE'
GROUP BY ALL
