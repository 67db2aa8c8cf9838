WITH wanted AS (
    SELECT site_id, unnest((
        SELECT list(DISTINCT split_part(file_name, '.', 1)) FROM migration_files WHERE file_name LIKE '%.sql'
    )) AS version
    FROM (SELECT DISTINCT site_id FROM schema_versions)
), applied AS (SELECT * FROM wanted SEMI JOIN schema_versions USING (site_id, version))
SELECT site_id, version, (row_number() OVER (PARTITION BY site_id ORDER BY version))::INT AS apply_order,
       EXISTS (FROM applied a WHERE a.site_id = m.site_id AND a.version > m.version) AS is_gap
FROM (SELECT * FROM wanted EXCEPT SELECT * FROM applied) m
