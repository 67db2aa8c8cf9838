SELECT * FROM (VALUES
    ('customers', 1, 'cust_id', 'bigint'), ('customers', 2, 'name', 'string'), ('customers', 3, 'city', 'string'),
    ('customers', 4, 'phone', 'string'),
    ('employees', 1, 'emp_id', 'bigint'), ('employees', 2, 'emp_name', 'string'),
    ('employees', 3, 'dept', 'string'), ('employees', 4, 'doj', 'date'), ('employees', 5, 'active', 'boolean'),
    ('products', 1, 'prod_id', 'bigint'), ('products', 2, 'prod_name', 'string'),
    ('products', 3, 'price', 'decimal'), ('products', 4, 'stock', 'bigint'),
    ('orders', 1, 'order_id', 'bigint'), ('orders', 2, 'cust_id', 'bigint'), ('orders', 3, 'order_dt', 'date'),
    ('orders', 4, 'amount', 'decimal'),
    ('shipments', 1, 'ship_no', 'bigint'), ('shipments', 2, 'resend_of', 'bigint'),
    ('shipments', 3, 'order_id', 'bigint'), ('shipments', 4, 'cust_id', 'bigint'),
    ('shipments', 5, 'cust_name', 'string'), ('shipments', 6, 'postcode', 'string'),
    ('shipments', 7, 'city', 'string'), ('shipments', 8, 'province', 'string'),
    ('shipments', 9, 'carrier', 'string'), ('shipments', 10, 'carrier_nm', 'string'),
    ('shipments', 11, 'ship_mode', 'string'), ('shipments', 12, 'ship_dt', 'date'),
    ('shipments', 13, 'weight', 'decimal'), ('shipments', 14, 'freight', 'decimal'),
    ('shipments', 15, 'insured', 'boolean'), ('shipments', 16, 'signed_by', 'string'),
    ('shipments', 17, 'fax', 'string'), ('shipments', 18, 'gate_code', 'string'),
    ('shipments', 19, 'remark', 'string'), ('shipments', 20, 'spare', 'string')
) AS listed(table_name, column_no, column_name, type)
