SELECT file_id, ship_no, cust_name, ship_dt, freight, insured, signed_by, track_no
FROM (SELECT * FROM stg_shipments UNION ALL BY NAME SELECT * FROM live_uploads WHERE table_name = 'shipments')
