SELECT DISTINCT rec_seq, cust_id,
       CASE WHEN cust_id IS NULL THEN 'no_customer' WHEN known_at <= loaded_at THEN 'ready'
            WHEN known_at > loaded_at THEN 'waited' ELSE 'orphan' END AS outcome,
       if(outcome = 'waited', (epoch_us(known_at) - epoch_us(loaded_at)) // 1000000, NULL) AS wait_seconds
FROM stg_orders
LEFT JOIN (SELECT cust_id, min(loaded_at) AS known_at FROM stg_customers GROUP BY cust_id) USING (cust_id)
