WITH cells AS (SELECT DISTINCT rec_seq, column_name, value FROM staged_cells WHERE table_name = 'shipments'),
together AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value, count(*) AS n
    FROM cells a JOIN cells b USING (rec_seq)
    WHERE a.value IS NOT NULL
    GROUP BY a.column_name, b.column_name, a.value, b.value
), per_value AS (SELECT determinant, dependent, value, sum(n) AS total, max(n) AS kept FROM together GROUP BY ALL),
pairs AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent
    FROM staging_columns a JOIN staging_columns b USING (table_name)
    WHERE table_name = 'shipments' AND a.column_no <> b.column_no
)
SELECT determinant, dependent, coalesce(sum(total), 0)::BIGINT AS n_records, count(value) AS n_values,
       coalesce(sum(total - kept), 0)::BIGINT AS n_exceptions, n_records > 0 AND n_exceptions = 0 AS holds
FROM pairs LEFT JOIN per_value USING (determinant, dependent)
GROUP BY determinant, dependent
