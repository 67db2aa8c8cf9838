WITH validated AS (
    SELECT rec_seq, order_id, concat_ws(',',
        if(order_id IS NULL, 'null_key', NULL),
        if(order_id IS NOT NULL AND rec_seq < max(rec_seq) OVER (PARTITION BY order_id), 'superseded', NULL),
        if(order_dt IS NULL, 'missing_date', NULL),
        if(amount < 1, 'low_amount', NULL),
        if(cust_id IS NOT NULL AND NOT EXISTS (FROM stg_customers c WHERE c.cust_id = o.cust_id), 'orphan', NULL)
    ) AS reasons
    FROM (SELECT DISTINCT * FROM stg_orders) o
)
SELECT rec_seq, order_id, if(reasons = '', 'clean', 'quarantine') AS route, reasons FROM validated
