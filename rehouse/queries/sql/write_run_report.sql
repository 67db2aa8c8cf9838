SELECT site_id, table_name, sum(n)::BIGINT AS n_rows, 'INCREMENTAL_SYNC' AS status,
       'Found ' || nullif(count(*) FILTER (n > 1), 0) || ' duplicate IDs' AS details
FROM (SELECT site_id, table_name, key_value, count(*) AS n FROM staged_rows GROUP BY ALL)
WHERE table_name <> 'shipments'
GROUP BY site_id, table_name
