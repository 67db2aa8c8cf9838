SELECT file_id, rec_no, site_id, emp_id, emp_name, dept, doj, active
FROM live_uploads
WHERE file_id IN (
    SELECT file_id FROM uploaded_tables WHERE table_name = 'employees'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY uploaded_at DESC, file_id DESC) = 1
)
