SELECT DISTINCT cust_id, name, nullif(city, '') AS city_name, phone
FROM stg_customers
WHERE rec_seq IN (SELECT kept_rec_seq FROM validated_rows WHERE table_name = 'customers')
