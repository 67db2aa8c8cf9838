WITH sets AS (
    SELECT table_name || '.' || column_name AS name, column_no = 1 AS is_parent, list_distinct(list(value)) AS members
    FROM staging_columns LEFT JOIN staged_cells USING (table_name, column_no, column_name, type)
    WHERE type = 'bigint'
    GROUP BY ALL
)
SELECT c.name AS child_column, p.name AS parent_column, len(c.members) AS n_child, len(p.members) AS n_parent,
       n_child + n_parent - list_unique(c.members || p.members)::BIGINT AS n_shared,
       n_shared / nullif(n_child, 0) AS containment, n_shared / nullif(n_parent, 0) AS coverage
FROM sets c JOIN sets p ON p.is_parent AND p.name <> c.name
