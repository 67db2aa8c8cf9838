WITH stored AS (
    SELECT * FROM stg_customers WHERE cust_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY rec_seq DESC) = 1
), compared AS (
    SELECT o.cust_id AS old_id, n.cust_id AS new_id,
           concat_ws(',', if(o.name IS DISTINCT FROM n.name, 'name', NULL),
                     if(o.city IS DISTINCT FROM n.city, 'city', NULL),
                     if(o.phone IS DISTINCT FROM n.phone, 'phone', NULL)) AS differing,
           (o.name IS NOT NULL AND n.name IS NULL) OR (o.city IS NOT NULL AND n.city IS NULL)
               OR (o.phone IS NOT NULL AND n.phone IS NULL) AS loses
    FROM stored o FULL JOIN (SELECT * FROM newest_uploads WHERE table_name = 'customers') n ON o.cust_id = n.cust_id
)
SELECT coalesce(old_id, new_id) AS cust_id,
       CASE WHEN old_id IS NULL THEN 'insert' WHEN new_id IS NULL THEN 'keep'
            WHEN differing = '' THEN 'same' ELSE 'update' END AS effect,
       if(effect = 'update', differing, '') AS changed_columns, effect = 'update' AND loses AS erases_value
FROM compared
