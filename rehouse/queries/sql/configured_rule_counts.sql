WITH sorted_out AS (
    SELECT r.* EXCLUDE (table_name, column_name), c.table_name, c.column_name,
           CASE WHEN coalesce(rule_type, '') NOT IN ('required', 'range', 'regex', 'enum')
                     OR (rule_type = 'range' AND min_value IS NULL AND max_value IS NULL) THEN 'ignored'
                WHEN c.type IS NULL
                     OR (rule_type = 'range' AND c.type NOT IN ('bigint', 'decimal'))
                     OR (rule_type IN ('regex', 'enum') AND c.type <> 'string')
                     OR (rule_type = 'regex' AND try(regexp_matches('', pattern)) IS NULL)
                     OR (rule_type = 'enum' AND coalesce(len(allowed), 0) = 0) THEN 'error' END AS skipped
    FROM quality_rules r
    LEFT JOIN staging_columns c ON c.table_name = lower(r.table_name) AND c.column_name = lower(r.column_name)
), counted AS (
    SELECT rule_id, count(*) FILTER (CASE rule_type
        WHEN 'required' THEN coalesce(value, '') = ''
        WHEN 'range' THEN value::DECIMAL(22, 2) < min_value OR value::DECIMAL(22, 2) > max_value
        WHEN 'regex' THEN NOT regexp_matches(value, pattern)
        WHEN 'enum' THEN NOT list_contains(allowed, value)
    END) AS n
    FROM sorted_out JOIN staged_cells USING (table_name, column_name)
    WHERE skipped IS NULL
    GROUP BY rule_id
)
SELECT rule_id, coalesce(skipped, if(n > 0, 'failed', 'passed')) AS status,
       if(skipped IS NULL, coalesce(n, 0), NULL) AS n_violations,
       if(n > 0, CASE rule_type WHEN 'required' THEN 'MISSING_VALUE' WHEN 'range' THEN 'OUT_OF_RANGE'
           WHEN 'regex' THEN 'INVALID_FORMAT' ELSE 'INVALID_CHOICE' END, NULL) AS issue_type,
       if(n > 0, format('{} ({} rows)', coalesce(msg, 'Validation Failed'), n), NULL) AS details
FROM sorted_out LEFT JOIN counted USING (rule_id)
