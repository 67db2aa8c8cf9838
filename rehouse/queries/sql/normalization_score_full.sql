WITH per_column AS (
    SELECT table_name, column_no, column_name, count(rec_seq) AS n_cells, count(rec_seq) - count(value) AS n_null,
           (type IN ('string', 'date') OR (type = 'boolean' AND n_null > 0))
               AND count(DISTINCT value) > 1 AND count(DISTINCT value) * 10 < n_cells AS is_redundant
    FROM staging_columns LEFT JOIN staged_cells USING (table_name, column_no, column_name, type)
    GROUP BY table_name, column_no, column_name, type
)
SELECT table_name, max(n_cells) AS n_rows, count(*)::INT AS n_columns,
       coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (is_redundant), '') AS redundant_columns,
       sum(n_null) / greatest(sum(n_cells), 1) AS null_ratio,
       least(100, 10 * count(*) FILTER (is_redundant) + if(sum(n_null) * 10 > sum(n_cells) * 3, 30, 0)
           + if(n_columns > 15 AND n_rows > 0, 20, 0))::INT AS score,
       if(score > 50, 'Needs Normalization', 'Good Structure') AS label
FROM per_column
GROUP BY table_name
