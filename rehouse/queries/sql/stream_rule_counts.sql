SELECT site_id, count(*) AS n_rows, count(*) FILTER (amount < 1) AS n_low_amount,
       count(*) FILTER (order_dt IS NULL) AS n_missing_date, count(*) FILTER (amount < 1 OR order_dt IS NULL) AS n_bad,
       (max(loaded_at) FILTER (amount < 1 OR order_dt IS NULL))::DATE AS last_bad_day
FROM stg_orders
GROUP BY site_id
