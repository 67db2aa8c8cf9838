SELECT table_name, column_name, value AS member_name, count(*) AS n_rows
FROM staged_cells
SEMI JOIN (
    SELECT table_name, column_name FROM staged_cells WHERE type = 'string'
    GROUP BY ALL HAVING count(DISTINCT value) > 1 AND count(DISTINCT value) * 10 < count(*)
) USING (table_name, column_name)
WHERE value <> ''
GROUP BY ALL
