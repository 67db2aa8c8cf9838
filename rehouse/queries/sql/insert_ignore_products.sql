SELECT prod_id, rec_seq, prod_name, try_cast(p.price AS DECIMAL(10, 2)) AS price, try_cast(p.stock AS INT) AS stock
FROM stg_products p
WHERE rec_seq IN (SELECT rec_seq FROM validated_rows WHERE table_name = 'products' AND reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY loaded_at >= TIMESTAMP '2024-07-01', rec_seq) = 1
