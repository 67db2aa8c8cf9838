SELECT order_id, count(DISTINCT rec_seq) AS n_records, min(rec_seq) AS first_rec_seq, max(rec_seq) AS last_rec_seq,
       count(DISTINCT (cust_id, order_dt, amount)) > 1 AS conflicting
FROM stg_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING n_records > 1
