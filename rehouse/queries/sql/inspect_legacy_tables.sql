SELECT file_id, coalesce(live_no, 0)::INT AS preview_no, table_name, n_live AS total_rows, rec_no, row_text
FROM uploaded_tables
LEFT JOIN (
    SELECT file_id, live_no, rec_no,
           string_agg(field_name || '=' || coalesce(value_text, 'NULL'), '; ' ORDER BY field_no) AS row_text
    FROM live_cells WHERE live_no <= 5 GROUP BY ALL
) USING (file_id)
