SELECT h.file_id,
       CASE WHEN h.table_name IS NULL THEN 'ignored' WHEN t.file_id IS NULL THEN 'broken' ELSE 'readable' END AS status,
       h.table_name, h.n_bytes, t.byte[1]::INT AS version_byte, t.header_length, t.record_length, t.n_fields,
       nullif(min(h.file_id) OVER (PARTITION BY h.site_id, h.digits), h.file_id) AS copy_of
FROM file_headers h LEFT JOIN uploaded_tables t ON t.file_id = h.file_id
WHERE h.origin = 'upload'
