SELECT table_name, loaded_at::DATE AS load_day, hour(loaded_at)::INT AS load_hour,
       count(*) AS n_rows, count(*) - count(key_value) AS n_null_keys
FROM staged_rows
WHERE table_name <> 'shipments'
GROUP BY ALL
