-- A set of columns is a mask with one bit per column.
WITH masks AS (
    SELECT table_name, list(column_name ORDER BY column_no) AS names, unnest(range(1, 1 << count(*))) AS mask
    FROM staging_columns WHERE table_name <> 'shipments' GROUP BY table_name
), chosen AS (
    SELECT *, [place + 1 FOR place IN range(len(names)) IF (mask >> place) & 1 = 1] AS places FROM masks
), near AS (
    SELECT table_name, mask, names, places, count(DISTINCT list_select(texts, places)) AS n_distinct,
           count(DISTINCT texts) AS n_variants
    FROM chosen JOIN staged_rows USING (table_name)
    GROUP BY table_name, mask, names, places
    HAVING n_distinct * 4 >= n_variants * 3
)
SELECT table_name, array_to_string(list_select(names, places), ',') AS key_columns, len(places)::INT AS n_columns,
       n_distinct, n_variants
FROM near k
WHERE NOT EXISTS (FROM near s WHERE s.table_name = k.table_name AND s.mask <> k.mask AND s.mask & k.mask = s.mask)
