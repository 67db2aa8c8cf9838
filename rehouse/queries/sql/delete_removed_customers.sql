WITH removed AS (
    SELECT cust_id FROM typed_records
    WHERE origin = 'upload' AND table_name = 'customers' AND cust_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY uploaded_at DESC, file_id DESC, rec_no DESC) = 1
        AND NOT is_live
)
SELECT cust_id,
       (SELECT count(*) FROM stg_customers c WHERE c.cust_id = r.cust_id) AS n_customer_rows,
       (SELECT count(*) FROM stg_orders o WHERE o.cust_id = r.cust_id) AS n_order_rows,
       coalesce((SELECT sum(amount) FROM stg_orders o WHERE o.cust_id = r.cust_id), 0)::DECIMAL(28, 2) AS amount_deleted
FROM removed r
