WITH used AS (SELECT * FROM header_fields JOIN uploaded_tables USING (origin, file_id) WHERE is_column)
SELECT table_name, field_name, type_letter, field_length, decimals, count(*) AS n_files,
       min(uploaded_at)::DATE AS first_seen, max(uploaded_at)::DATE AS last_seen,
       any_value(n_in_table - n_with_name) AS n_files_without, any_value(n_types > 1) AS type_conflict
FROM used
JOIN (SELECT table_name, count(*) AS n_in_table FROM uploaded_tables GROUP BY ALL) USING (table_name)
JOIN (
    SELECT table_name, field_name, count(*) AS n_with_name, count(DISTINCT type_letter) AS n_types
    FROM used GROUP BY ALL
) USING (table_name, field_name)
GROUP BY ALL
