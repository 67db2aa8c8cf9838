SELECT city AS city_name, date_trunc('quarter', min(loaded_at))::DATE AS first_batch
FROM stg_customers
WHERE length(city) BETWEEN 1 AND 50
GROUP BY city
