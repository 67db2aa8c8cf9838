WITH kept AS (SELECT table_name, kept_rec_seq AS rec_seq FROM validated_rows),
members AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY member) AS id
    FROM (SELECT 'cities' AS table_name, city AS member FROM stg_customers
          UNION SELECT 'departments', dept FROM stg_employees)
    WHERE length(member) BETWEEN 1 AND 50
), literals AS (
    SELECT table_name, id, [id::VARCHAR, '''' || replace(member, '''', '''''') || ''''] AS texts FROM members
    UNION
    SELECT 'customers_norm', cust_id,
           [cust_id::VARCHAR, '''' || replace(name, '''', '''''') || '''', id::VARCHAR,
            '''' || replace(phone, '''', '''''') || '''']
    FROM stg_customers LEFT JOIN members ON table_name = 'cities' AND member = city
    WHERE rec_seq IN (SELECT rec_seq FROM kept WHERE table_name = 'customers')
    UNION
    SELECT 'employees_norm', emp_id,
           [emp_id::VARCHAR, '''' || replace(emp_name, '''', '''''') || '''', id::VARCHAR, '''' || doj || '''',
            active::INT::VARCHAR]
    FROM stg_employees LEFT JOIN members ON table_name = 'departments' AND member = dept
    WHERE rec_seq IN (SELECT rec_seq FROM kept WHERE table_name = 'employees')
    UNION
    SELECT 'products_norm', prod_id,
           [prod_id::VARCHAR, '''' || replace(prod_name, '''', '''''') || '''', price::VARCHAR, stock::VARCHAR]
    FROM stg_products WHERE rec_seq IN (SELECT rec_seq FROM kept WHERE table_name = 'products')
    UNION
    SELECT 'orders_norm', order_id, [order_id::VARCHAR, cust_id::VARCHAR, '''' || order_dt || '''', amount::VARCHAR]
    FROM stg_orders WHERE rec_seq IN (SELECT rec_seq FROM kept WHERE table_name = 'orders')
), lines AS (
    SELECT table_name, id, (row_number() OVER (PARTITION BY table_name ORDER BY id) + 199) // 200 AS batch_no,
           chr(10) || '  (' || array_to_string([coalesce(text, 'NULL') FOR text IN texts], ', ') || ')' AS line
    FROM literals
)
SELECT table_name, batch_no, count(id) AS n_rows,
       format('INSERT INTO `{}` (`{}`) VALUES', table_name, replace(names, ' ', '`, `'))
           || string_agg(line, ',' ORDER BY id) || ';' AS statement
FROM (VALUES
    ('cities', 'city_id city_name'),
    ('departments', 'dept_id dept_name'),
    ('customers_norm', 'cust_id name city_id phone'),
    ('employees_norm', 'emp_id emp_name dept_id doj active'),
    ('products_norm', 'prod_id prod_name price stock'),
    ('orders_norm', 'order_id cust_id order_dt amount')
) AS layouts(table_name, names),
LATERAL (SELECT id, batch_no, line FROM lines WHERE lines.table_name = layouts.table_name
         UNION ALL SELECT NULL, 0, NULL)
GROUP BY table_name, names, batch_no
