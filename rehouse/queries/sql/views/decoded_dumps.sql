SELECT dump_id, left(file_name, -4) || '.dbf' AS dbf_name,
       CASE WHEN regexp_full_match(bare, '[0-9A-Fa-f]*') AND length(bare) % 2 = 0 THEN upper(bare) END AS digits
FROM (SELECT *, regexp_replace(hex_text, '[ \n\r]', '', 'g') AS bare FROM hex_dumps)
WHERE lower(file_name) LIKE '%.hex'
