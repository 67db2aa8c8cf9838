SELECT order_id, cust_id, order_dt, amount::DECIMAL(18, 2) AS amount, file_id
FROM (SELECT * FROM stg_orders UNION ALL BY NAME SELECT * FROM newest_uploads WHERE table_name = 'orders')
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id NULLS LAST, rec_seq DESC) = 1
