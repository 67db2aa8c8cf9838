WITH patterns AS (
    SELECT rec_seq, count(*) FILTER (value IS NULL)::INT AS n_null_columns,
           coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (value IS NULL), '') AS null_columns
    FROM (SELECT DISTINCT * FROM staged_cells WHERE table_name = 'shipments')
    GROUP BY rec_seq
)
SELECT null_columns, n_null_columns, count(*) AS n_rows, count(*) / (SELECT count(*) FROM stg_shipments) AS row_share
FROM stg_shipments JOIN patterns USING (rec_seq)
GROUP BY null_columns, n_null_columns
