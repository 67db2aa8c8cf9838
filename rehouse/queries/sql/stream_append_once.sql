SELECT DISTINCT rec_seq, site_id, ship_no, order_id, freight, remark FROM stg_shipments
