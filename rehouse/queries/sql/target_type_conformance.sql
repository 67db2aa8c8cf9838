WITH targets AS (
    SELECT table_name, column_name, type, column_no = 1 OR column_name LIKE '%name' AS is_required,
           if(column_name = 'phone', 20, 50) AS max_length,
           CASE type WHEN 'bigint' THEN 'INT' WHEN 'string' THEN format('VARCHAR({})', max_length)
               WHEN 'decimal' THEN 'DECIMAL(10,2)' ELSE upper(type) END AS target_type
    FROM staging_columns WHERE table_name <> 'shipments'
)
SELECT table_name, column_name, target_type,
       count(*) FILTER (CASE type WHEN 'bigint' THEN value::BIGINT NOT BETWEEN -2147483648 AND 2147483647
           WHEN 'string' THEN length(value) > max_length
           WHEN 'decimal' THEN abs(value::DECIMAL(14, 2)) >= 100000000 END) AS n_too_big,
       count(rec_seq) FILTER (is_required AND value IS NULL) AS n_null_refused,
       max(CASE WHEN type = 'string' THEN length(value)
           WHEN type IN ('bigint', 'decimal') THEN length(regexp_extract(value, '\d+')) END)::INT AS needed_size
FROM targets LEFT JOIN staged_cells USING (table_name, column_name, type)
GROUP BY ALL
