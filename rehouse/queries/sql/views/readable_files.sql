SELECT h.*, (n_bytes - header_length) // record_length AS n_records
FROM file_headers h
JOIN (
    SELECT origin, file_id, sum(field_length) AS needed FROM header_fields GROUP BY ALL HAVING bool_or(is_column)
) f USING (origin, file_id)
WHERE table_name IS NOT NULL AND header_length <= n_bytes AND record_length > needed
