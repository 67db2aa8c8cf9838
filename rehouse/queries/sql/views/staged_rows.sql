-- The rows of all staging tables, with their data columns as a list of texts.
SELECT 'customers' AS table_name, rec_seq, site_id, loaded_at, cust_id AS key_value, [
    cust_id::VARCHAR, name, city, phone
] AS texts FROM stg_customers
UNION ALL
SELECT 'employees' AS table_name, rec_seq, site_id, loaded_at, emp_id AS key_value, [
    emp_id::VARCHAR, emp_name, dept, doj::VARCHAR, active::VARCHAR
] AS texts FROM stg_employees
UNION ALL
SELECT 'products' AS table_name, rec_seq, site_id, loaded_at, prod_id AS key_value, [
    prod_id::VARCHAR, prod_name, price::VARCHAR, stock::VARCHAR
] AS texts FROM stg_products
UNION ALL
SELECT 'orders' AS table_name, rec_seq, site_id, loaded_at, order_id AS key_value, [
    order_id::VARCHAR, cust_id::VARCHAR, order_dt::VARCHAR, amount::VARCHAR
] AS texts FROM stg_orders
UNION ALL
SELECT 'shipments' AS table_name, rec_seq, site_id, loaded_at, NULL AS key_value, [
    ship_no::VARCHAR, resend_of::VARCHAR, order_id::VARCHAR, cust_id::VARCHAR, cust_name, postcode, city, province,
    carrier, carrier_nm, ship_mode, ship_dt::VARCHAR, weight::VARCHAR, freight::VARCHAR, insured::VARCHAR,
    signed_by, fax, gate_code, remark, spare
] AS texts FROM stg_shipments
