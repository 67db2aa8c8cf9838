SELECT cust_id, name, nullif(city, '') AS city_name, phone
FROM stg_customers
WHERE cust_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY rec_seq DESC) = 1
    AND length(name) <= 50 AND coalesce(length(city), 0) <= 50 AND coalesce(length(phone), 0) <= 20
