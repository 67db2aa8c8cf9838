SELECT * FROM live_uploads
WHERE key_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, key_value ORDER BY uploaded_at DESC, file_id DESC, rec_no DESC) = 1
