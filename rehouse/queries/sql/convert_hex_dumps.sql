SELECT dump_id, dbf_name, if(digits IS NULL, 'invalid', 'converted') AS status,
       length(digits) // 2 AS n_bytes, sha256(unhex(digits)) AS sha256
FROM decoded_dumps
