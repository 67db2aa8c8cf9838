SELECT table_name || '_norm' AS table_name, count(DISTINCT kept_rec_seq) AS n_rows,
       count(rec_seq) - count(DISTINCT kept_rec_seq) AS n_skipped,
       count(DISTINCT rec_seq) FILTER (rec_seq = kept_rec_seq AND is_unlinked) AS n_unlinked
FROM (VALUES ('customers'), ('employees'), ('products'), ('orders')) AS keyed(table_name)
LEFT JOIN validated_rows USING (table_name)
GROUP BY keyed.table_name
UNION ALL
SELECT 'cities', count(DISTINCT city), 0, 0 FROM stg_customers WHERE length(city) BETWEEN 1 AND 50
UNION ALL
SELECT 'departments', count(DISTINCT dept), 0, 0 FROM stg_employees WHERE length(dept) BETWEEN 1 AND 50
