-- The keyed staging rows, each with the reason why it is invalid and the record that is kept for its key.
WITH customers AS (
    SELECT 'customers' AS table_name, rec_seq, cust_id AS key_value, nullif(city, '') IS NULL AS is_unlinked,
           CASE WHEN cust_id IS NULL THEN 'null_key' WHEN name IS NULL THEN 'null_name'
                WHEN length(name) > 50 OR length(city) > 50 OR length(phone) > 20 THEN 'too_long' END AS reason
    FROM stg_customers
), everything AS (
    SELECT * FROM customers
    UNION ALL
    SELECT 'employees', rec_seq, emp_id, nullif(dept, '') IS NULL,
           CASE WHEN emp_id IS NULL THEN 'null_key' WHEN emp_name IS NULL THEN 'null_name'
                WHEN length(emp_name) > 50 OR length(dept) > 50 THEN 'too_long' END
    FROM stg_employees
    UNION ALL
    SELECT 'products', rec_seq, prod_id, false,
           CASE WHEN prod_id IS NULL THEN 'null_key' WHEN prod_name IS NULL THEN 'null_name'
                WHEN length(prod_name) > 50 THEN 'too_long'
                WHEN abs(price) >= 100000000 OR stock NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow' END
    FROM stg_products
    UNION ALL
    SELECT 'orders', rec_seq, order_id, cust_id IS NULL,
           CASE WHEN order_id IS NULL THEN 'null_key' WHEN abs(amount) >= 100000000 THEN 'overflow'
                WHEN cust_id IS NOT NULL AND cust_id NOT IN (SELECT key_value FROM customers WHERE reason IS NULL)
                    THEN 'orphan' END
    FROM stg_orders
)
SELECT *, min(rec_seq) FILTER (reason IS NULL) OVER (PARTITION BY table_name, key_value) AS kept_rec_seq
FROM everything
