SELECT file_id, rec_no, field_name, type_letter, text AS raw_text, value_text AS salvaged
FROM live_cells
WHERE text IS NOT NULL AND CASE type_letter
    WHEN 'N' THEN NOT regexp_full_match(text, '[+-]?\d*\.?\d*') OR NOT regexp_matches(text, '\d')
        OR length(split_part(text, '.', 2)) > decimals
    WHEN 'D' THEN value_text IS NULL
    WHEN 'L' THEN value_text IS NULL AND text <> '?'
END
