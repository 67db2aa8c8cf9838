WITH months AS (
    SELECT table_name, site_id, date_trunc('month', loaded_at)::DATE AS load_month,
           count(*) AS n_rows, count(is_bad) AS n_bad, count(is_bad) / count(*) AS bad_share
    FROM staged_rows
    LEFT JOIN (SELECT DISTINCT table_name, rec_seq, true AS is_bad FROM rule_breaches) USING (table_name, rec_seq)
    WHERE table_name IN ('customers', 'employees', 'orders')
    GROUP BY ALL
)
SELECT *, lag(bad_share) OVER (PARTITION BY table_name, site_id ORDER BY load_month) AS previous_share FROM months
