SELECT table_name, count(n_rows) AS n_sites, coalesce(sum(n_rows), 0)::BIGINT AS total_rows,
       count(*) - count(n_rows) AS n_issues
FROM (
    SELECT table_name, n_rows FROM reported_loads WHERE recency = 1
    UNION ALL
    SELECT issue['table'], NULL FROM reported_issues WHERE recency = 1
)
WHERE table_name IS NOT NULL
GROUP BY table_name
