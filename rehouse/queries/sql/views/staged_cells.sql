SELECT * EXCLUDE (texts), texts[column_no] AS value
FROM staged_rows JOIN staging_columns USING (table_name)
