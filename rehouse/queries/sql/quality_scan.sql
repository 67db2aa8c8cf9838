SELECT table_name, 'DUPLICATE_PK' AS issue_type, count(*) AS n, format('Found {} duplicate IDs', count(*)) AS details
FROM (SELECT table_name FROM staged_rows GROUP BY table_name, key_value HAVING count(*) > 1)
WHERE table_name <> 'shipments'
GROUP BY table_name
UNION ALL
SELECT table_name, issue_type, count(*), format('{} ({} rows)', message, count(*))
FROM rule_breaches
JOIN (VALUES
    ('name', 'MISSING_VALUE', 'Customer name is missing'),
    ('phone', 'INVALID_FORMAT', 'Invalid Phone Number (Must be 10 digits)'),
    ('amount', 'OUT_OF_RANGE', 'Order amount cannot be zero or negative'),
    ('order_dt', 'MISSING_VALUE', 'Order Date is missing'),
    ('dept', 'INVALID_CHOICE', 'Invalid Department Name')
) AS wording(column_name, issue_type, message) USING (column_name)
GROUP BY table_name, issue_type, message
