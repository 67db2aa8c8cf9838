WITH per_column AS (
    SELECT file_id, field_no, field_name, count(*) AS n_rows, count(*) - count(value_text) AS n_null,
           type_letter <> 'N' AND (type_letter <> 'L' OR n_null > 0)
               AND count(DISTINCT value_text) > 1 AND count(DISTINCT value_text) * 10 < count(*) AS is_redundant
    FROM live_cells WHERE live_no <= 500
    GROUP BY file_id, field_no, field_name, type_letter
), per_file AS (
    SELECT file_id, max(n_rows)::INT AS head_rows, count(*) AS n_columns, count(*) FILTER (is_redundant) AS n_redundant,
           string_agg(field_name, ', ' ORDER BY field_no) FILTER (is_redundant) AS redundant,
           sum(n_null) * 10 > sum(n_rows) * 3 AS is_sparse, sum(n_null) * 100 // sum(n_rows) AS empty_percent
    FROM per_column GROUP BY file_id
)
SELECT file_id, head_rows AS n_rows,
       least(100, 10 * n_redundant + if(is_sparse, 30, 0) + if(n_columns > 15, 20, 0))::INT AS score,
       'NDS Score: ' || score || '/100. ' || if(score = 0, 'Structure looks good.', concat_ws(' ',
           'High Redundancy in: ' || redundant || '. Suggest extracting to master tables.',
           if(is_sparse, 'Sparse Data (' || empty_percent || '% Empty). Potential 1NF violation.', NULL),
           if(n_columns > 15, 'Table is too wide (' || n_columns || ' columns). Consider vertical partitioning.', NULL)
       )) AS details,
       if(score > 50, 'High', 'Low') AS severity
FROM per_file
