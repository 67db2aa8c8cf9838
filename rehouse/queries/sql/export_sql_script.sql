WITH lines AS (
    SELECT file_id, table_name, live_no, ((live_no - 1) // 200 + 1)::INT AS batch_no,
           string_agg('`' || replace(field_name, '`', '``') || '`', ', ' ORDER BY field_no) AS names,
           string_agg(CASE WHEN value_text IS NULL THEN 'NULL' WHEN type_letter = 'N' THEN value_text
                           WHEN type_letter = 'L' THEN if(value_text = 'true', '1', '0')
                           ELSE '''' || replace(value_text, '''', '''''') || '''' END, ', ' ORDER BY field_no) AS line
    FROM live_cells
    GROUP BY ALL
)
SELECT file_id, batch_no, table_name, count(*)::INT AS n_rows,
       format('INSERT INTO `{}` ({}) VALUES{};', replace(table_name, '`', '``'), any_value(names),
              string_agg(chr(10) || '  (' || line || ')', ',' ORDER BY live_no)) AS statement
FROM lines
GROUP BY file_id, batch_no, table_name
