WITH customers AS (SELECT * FROM newest_uploads WHERE table_name = 'customers'),
employees AS (SELECT * FROM newest_uploads WHERE table_name = 'employees'),
products AS (SELECT * FROM newest_uploads WHERE table_name = 'products'),
placed AS (SELECT * FROM newest_uploads WHERE table_name = 'orders'),
known AS (
    SELECT cust_id FROM customers
    WHERE length(name) <= 50 AND coalesce(length(city), 0) <= 50 AND coalesce(length(phone), 0) <= 20
)
SELECT 'read' AS stage, table_name, n_processed AS n FROM upload_totals WHERE n_broken < n_files
UNION ALL
SELECT 'staged', table_name,
       if(has_key, (SELECT count(*) FROM newest_uploads u WHERE u.table_name = t.table_name), n_processed)
FROM upload_totals t WHERE n_broken < n_files
UNION ALL
SELECT 'broken', table_name, n_broken FROM upload_totals WHERE n_broken > 0
UNION ALL
SELECT 'violations', 'customers',
       count(*) FILTER (name IS NULL) + count(*) FILTER (NOT regexp_full_match(phone, '[0-9]{10}'))
FROM customers
UNION ALL
SELECT 'violations', 'employees', count(*) FROM employees WHERE dept NOT IN ('IT', 'HR', 'SALES', 'ADMIN')
UNION ALL
SELECT 'violations', 'products', 0
UNION ALL
SELECT 'violations', 'orders', count(*) FILTER (amount < 1) + count(*) FILTER (order_dt IS NULL) FROM placed
UNION ALL
SELECT 'normalized', 'cities', count(DISTINCT city) FROM customers WHERE length(city) <= 50
UNION ALL
SELECT 'normalized', 'departments', count(DISTINCT dept) FROM employees WHERE length(dept) <= 50
UNION ALL
SELECT 'normalized', 'customers_norm', count(*) FROM known
UNION ALL
SELECT 'normalized', 'employees_norm', count(*) FROM employees
WHERE length(emp_name) <= 50 AND coalesce(length(dept), 0) <= 50
UNION ALL
SELECT 'normalized', 'products_norm', count(*) FROM products
WHERE length(prod_name) <= 50 AND coalesce(abs(price), 0) < 100000000
  AND coalesce(stock, 0) BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'normalized', 'orders_norm', count(*) FROM placed
WHERE coalesce(abs(amount), 0) < 100000000 AND (cust_id IS NULL OR cust_id IN (SELECT cust_id FROM known))
