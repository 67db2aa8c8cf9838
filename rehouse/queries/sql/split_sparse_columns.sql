WITH cells AS (SELECT DISTINCT * FROM staged_cells WHERE table_name = 'shipments'),
placed AS (
    SELECT column_name, if(count(value) * 2 < count(rec_seq), 'side', 'main') AS stored_in, count(value) AS n_filled
    FROM staging_columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name = 'shipments'
    GROUP BY column_name
), sizes AS (
    SELECT count(DISTINCT rec_seq) AS n_main,
           count(DISTINCT rec_seq) FILTER (stored_in = 'side' AND value IS NOT NULL) AS n_side
    FROM cells JOIN placed USING (column_name)
)
SELECT column_name, stored_in,
       if(stored_in = 'main', (SELECT n_main FROM sizes), (SELECT n_side FROM sizes)) AS n_table_rows, n_filled
FROM placed
