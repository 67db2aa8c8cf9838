SELECT * FROM staged_cells
WHERE CASE table_name || '.' || column_name
    WHEN 'customers.name' THEN coalesce(value, '') = ''
    WHEN 'customers.phone' THEN NOT regexp_full_match(value, '[0-9]{10}')
    WHEN 'orders.amount' THEN value::DECIMAL(14, 2) < 1
    WHEN 'orders.order_dt' THEN value IS NULL
    WHEN 'employees.dept' THEN value NOT IN ('IT', 'HR', 'SALES', 'ADMIN')
END
