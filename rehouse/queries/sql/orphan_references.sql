SELECT child_column, missing_key, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites, min(rec_seq) AS first_rec_seq
FROM (
    SELECT 'orders.cust_id' AS child_column, cust_id AS missing_key, site_id, rec_seq
    FROM stg_orders ANTI JOIN stg_customers USING (cust_id)
    UNION ALL
    SELECT 'shipments.cust_id', cust_id, site_id, rec_seq FROM stg_shipments ANTI JOIN stg_customers USING (cust_id)
    UNION ALL
    SELECT 'shipments.order_id', order_id, site_id, rec_seq FROM stg_shipments ANTI JOIN stg_orders USING (order_id)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
