WITH described AS (
    SELECT origin, file_id, field_no::INT AS field_no, byte[32 * field_no + 1 : 32 * field_no + 32] AS slot,
           slot[1 : list_position(slot[1 : 11] || [0], 0)] AS name_bytes,
           trim(coalesce(array_to_string([chr(b::INT) FOR b IN name_bytes IF b BETWEEN 32 AND 126], ''), ''))
               AS field_name,
           upper(chr(slot[12]::INT)) AS type_letter, slot[17]::INT AS field_length, slot[18]::INT AS decimals
    FROM (SELECT origin, file_id, byte, unnest(range(1, n_fields + 1)) AS field_no FROM file_headers)
)
SELECT * EXCLUDE (slot, name_bytes),
       (1 + sum(field_length) OVER (PARTITION BY origin, file_id ORDER BY field_no) - field_length)::INT AS byte_offset,
       field_name <> '' AND field_no = max(field_no) OVER (PARTITION BY origin, file_id, field_name) AS is_column
FROM described
