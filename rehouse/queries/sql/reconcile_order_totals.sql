WITH sorted_out AS (
    SELECT coalesce(left(order_dt::VARCHAR, 7), 'none') AS order_month, amount,
           CASE WHEN reason = 'orphan' THEN 'orphan' WHEN reason IS NOT NULL THEN 'invalid'
                WHEN rec_seq = kept_rec_seq AND row_number() OVER (PARTITION BY rec_seq) = 1 THEN 'kept'
                ELSE 'duplicate' END AS bucket
    FROM stg_orders JOIN (SELECT DISTINCT * FROM validated_rows WHERE table_name = 'orders') USING (rec_seq)
)
SELECT order_month, bucket, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM sorted_out
GROUP BY ALL
