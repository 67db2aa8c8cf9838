-- byte[n + 1] is the byte at offset n.
WITH opened AS (
    SELECT *, length(digits) // 2 AS n_bytes,
           ('0x0' || substr(digits, 19, 2) || substr(digits, 17, 2))::INT AS header_length,
           [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(left(digits, 2 * header_length), '..')] AS byte
    FROM sent_files
)
SELECT *,
       CASE WHEN lower(file_name) LIKE '%.dbf' THEN lower(left(file_name, -4)) END AS table_name,
       byte[5] + 256 * (byte[6] + 256 * (byte[7] + 256 * byte[8])) AS n_declared,
       (byte[11] + 256 * byte[12])::INT AS record_length,
       list_min([slot FOR slot IN range(header_length // 32) IF byte[33 + 32 * slot] = 13])::INT AS n_fields
FROM opened
