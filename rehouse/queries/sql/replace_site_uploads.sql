WITH files AS (
    SELECT *, lower(file_name) LIKE '%.dbf' AS is_dbf,
           upload_id = first(upload_id) OVER (PARTITION BY site_id ORDER BY uploaded_at DESC, file_id DESC)
               AS is_current
    FROM dbf_files
)
SELECT file_id, site_id, upload_id, file_name, octet_length(content) AS n_bytes,
       count(*) FILTER (is_dbf AND NOT is_current) OVER (PARTITION BY site_id) AS n_replaced
FROM files
QUALIFY is_dbf AND is_current
