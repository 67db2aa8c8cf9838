SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT rec_seq) AS n_records,
       count(DISTINCT texts) AS n_variants, min(rec_seq) AS first_rec_seq, max(rec_seq) AS last_rec_seq
FROM staged_rows
WHERE table_name <> 'shipments'
GROUP BY ALL
HAVING count(*) > 1
