-- Uploaded files and decoded hex dumps, with their bytes as upper-case hex digits.
SELECT 'upload' AS origin, file_id, site_id, uploaded_at, file_name, hex(content) AS digits FROM dbf_files
UNION ALL
SELECT 'dump', dump_id, NULL, NULL, dbf_name, digits FROM decoded_dumps WHERE digits IS NOT NULL
