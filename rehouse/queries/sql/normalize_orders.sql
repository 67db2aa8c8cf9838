SELECT DISTINCT order_id, cust_id, order_dt, try_cast(amount AS DECIMAL(10, 2)) AS amount
FROM stg_orders
WHERE rec_seq IN (SELECT kept_rec_seq FROM validated_rows WHERE table_name = 'orders')
