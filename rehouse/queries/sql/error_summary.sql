WITH distinct_errors AS (
    SELECT site_id, coalesce(entry.context, '') AS context, coalesce(entry.error, '') AS message,
           coalesce(entry.time, '') AS moment, date_trunc('month', min(saved_at))::DATE AS error_month
    FROM (SELECT site_id, saved_at, unnest(errors) AS entry FROM readable_reports)
    GROUP BY ALL
)
SELECT context, error_month, count(*) AS n_errors, count(DISTINCT site_id) AS n_sites,
       first(message ORDER BY n_alike DESC, message) AS top_error
FROM (SELECT *, count(*) OVER (PARTITION BY context, error_month, message) AS n_alike FROM distinct_errors)
GROUP BY ALL
