WITH arrivals AS (
    SELECT table_name, key_value, false AS is_new FROM staged_rows
    UNION ALL
    SELECT table_name, key_value, true FROM live_uploads
)
SELECT table_name, n_files, n_broken, n_processed,
       count(*) FILTER (has_key AND is_new AND key_value IS NULL) AS n_rejected,
       if(has_key, count(DISTINCT key_value) FILTER (NOT is_new), count(*) FILTER (NOT is_new)) AS n_before,
       if(has_key, count(DISTINCT key_value), count(is_new)) AS n_after,
       if(n_broken = n_files, 'FAILED', 'INCREMENTAL_SYNC') AS status
FROM upload_totals LEFT JOIN arrivals USING (table_name)
GROUP BY table_name, n_files, n_broken, n_processed, has_key
