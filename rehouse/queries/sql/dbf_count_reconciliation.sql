SELECT file_id, table_name, n_declared, n_records, n_records - n_live AS n_deleted, n_live,
       ((n_bytes - header_length) % record_length)::INT AS leftover_bytes,
       CASE WHEN right(digits, 2 * leftover_bytes) NOT IN ('', '1A') THEN 'truncated'
            WHEN n_declared <> n_records THEN 'count_mismatch' ELSE 'ok' END AS status
FROM uploaded_tables
