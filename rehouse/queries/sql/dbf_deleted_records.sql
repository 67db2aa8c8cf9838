SELECT file_id, rec_no, order_id, cust_id, order_dt, amount,
       coalesce(order_id IN (SELECT order_id FROM live_uploads WHERE table_name = 'orders'), false) AS live_elsewhere
FROM typed_records
WHERE origin = 'upload' AND table_name = 'orders' AND NOT is_live
