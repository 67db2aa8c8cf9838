-- Each column of each record with its raw bytes, its text and its value as text. Numbers may have 37 digits.
WITH texts AS (
    SELECT r.* EXCLUDE (record), field_no, field_name, type_letter, decimals,
           regexp_extract_all(substr(record, 2 * byte_offset + 1, 2 * field_length), '..') AS raw,
           nullif(trim(decode(unhex(array_to_string([b FOR b IN raw IF b BETWEEN '20' AND '7E'], '')))), '') AS text
    FROM file_records r JOIN header_fields f USING (origin, file_id)
    WHERE is_column
), numbers AS (
    SELECT *,
           regexp_replace(split_part(text, '.', 1), '\D', '', 'g') AS whole,
           rpad(regexp_replace(regexp_extract(text, '\.(.*)', 1), '\D', '', 'g'), decimals + 1, '0') AS fraction,
           ((try_cast('0' || whole || fraction AS HUGEINT) + 5) // 10)::VARCHAR AS scaled,
           repeat('0', decimals + 1 - length(scaled)) || scaled AS padded
    FROM texts
)
SELECT * EXCLUDE (whole, fraction, scaled, padded),
       CASE type_letter
           WHEN 'N' THEN if(starts_with(text, '-') AND scaled <> '0', '-', '')
               || if(decimals = 0, padded, left(padded, -decimals) || '.' || right(padded, decimals))
           WHEN 'D' THEN if(regexp_full_match(text, '\d{8}') AND text >= '0001',
               try_cast(concat_ws('-', text[1:4], text[5:6], text[7:8]) AS DATE)::VARCHAR, NULL)
           WHEN 'L' THEN CASE WHEN upper(text) IN ('Y', 'T', '1') THEN 'true'
               WHEN upper(text) IN ('N', 'F', '0') THEN 'false' END
           ELSE text
       END AS value_text
FROM numbers
