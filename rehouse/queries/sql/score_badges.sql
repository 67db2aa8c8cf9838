SELECT report_id, issue_no, site_id, issue['table'] AS table_name,
       try_cast(regexp_extract(issue.details, 'Score: ([0-9]+)', 1) AS INT) AS score,
       CASE WHEN score > 50 THEN 'Needs Normalization' WHEN score <= 50 THEN 'Good Structure' END AS label
FROM reported_issues
WHERE issue.type = 'NDS_SCORE'
