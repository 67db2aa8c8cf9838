SELECT file_id, field_no, field_name, type_letter, field_length, decimals, byte_offset,
       CASE type_letter
           WHEN 'C' THEN format('VARCHAR({})', field_length)
           WHEN 'N' THEN if(decimals = 0, 'INT', format('DECIMAL({},{})', field_length, decimals))
           WHEN 'D' THEN 'DATE' WHEN 'L' THEN 'BOOLEAN' WHEN 'M' THEN 'TEXT' ELSE 'VARCHAR(255)'
       END AS sql_type,
       CASE WHEN sql_type <> 'INT' OR field_length < 10 THEN sql_type
            WHEN field_length <= 18 THEN 'BIGINT' ELSE format('DECIMAL({},0)', field_length) END AS safe_type
FROM header_fields JOIN readable_files USING (origin, file_id)
WHERE origin = 'upload'
