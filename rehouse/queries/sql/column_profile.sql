WITH counted AS (SELECT table_name, column_name, value, count(*) AS n FROM staged_cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_empty,
       count(value) AS n_distinct, n_distinct / greatest(n_rows, 1) AS distinct_ratio,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM staging_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
