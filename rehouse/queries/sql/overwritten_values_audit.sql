WITH changes AS (
    SELECT rec_seq, column_name, key_value AS cust_id, lag(rec_seq) OVER history AS old_rec_seq,
           lag(value) OVER history AS old_value, value AS new_value
    FROM (SELECT DISTINCT * FROM staged_cells WHERE table_name = 'customers' AND key_value IS NOT NULL)
    WINDOW history AS (PARTITION BY key_value, column_name ORDER BY rec_seq)
)
SELECT *, rec_seq = max(rec_seq) OVER (PARTITION BY cust_id, column_name) AS is_final
FROM changes
WHERE old_rec_seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
