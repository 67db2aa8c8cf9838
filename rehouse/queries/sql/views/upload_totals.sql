SELECT h.table_name, count(*) AS n_files, count(*) - count(t.file_id) AS n_broken,
       coalesce(sum(n_live), 0)::BIGINT AS n_processed,
       h.table_name IN ('customers', 'employees', 'products', 'orders') AS has_key
FROM file_headers h LEFT JOIN uploaded_tables t ON t.file_id = h.file_id
WHERE h.origin = 'upload' AND h.table_name IS NOT NULL
GROUP BY h.table_name
