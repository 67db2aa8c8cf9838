SELECT *,
       CASE table_name
           WHEN 'customers' THEN cust_id WHEN 'employees' THEN emp_id
           WHEN 'products' THEN prod_id WHEN 'orders' THEN order_id
       END AS key_value
FROM typed_records
WHERE origin = 'upload' AND is_live
