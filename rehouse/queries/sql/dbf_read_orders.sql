SELECT file_id, rec_no, order_id, cust_id, order_dt, amount, paid FROM live_uploads WHERE table_name = 'orders'
