SELECT 'cities' AS dimension, city AS member_name, count(*) AS n_rows
FROM stg_customers WHERE length(city) BETWEEN 1 AND 50 GROUP BY city
UNION ALL
SELECT 'departments', dept, count(*) FROM stg_employees WHERE length(dept) BETWEEN 1 AND 50 GROUP BY dept
