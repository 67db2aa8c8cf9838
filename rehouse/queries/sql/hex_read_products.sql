SELECT file_id AS dump_id, rec_no, prod_id, prod_name, price, stock
FROM typed_records
WHERE origin = 'dump' AND table_name = 'products' AND is_live
