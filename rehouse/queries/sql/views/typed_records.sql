-- Every record with the standard columns of all tables; those that its file lacks are null.
WITH by_name AS (
    SELECT origin, file_id, site_id, uploaded_at, table_name, rec_no, is_live,
           map_from_entries(list(cell) FILTER (type_letter = 'N' AND NOT regexp_matches(value_text, '\.0*[1-9]')))
               AS whole_numbers,
           map_from_entries(list(cell) FILTER (type_letter = 'N' AND NOT regexp_matches(value_text, '\...0*[1-9]')))
               AS cents,
           map_from_entries(list(cell) FILTER (type_letter = 'D')) AS dates,
           map_from_entries(list(cell) FILTER (type_letter = 'L')) AS logicals,
           map_from_entries(list(cell) FILTER (type_letter = 'C')) AS texts
    FROM (SELECT *, (field_name, value_text) AS cell FROM record_cells)
    GROUP BY ALL
)
SELECT origin, file_id, site_id, uploaded_at, table_name, rec_no, is_live,
       try_cast(whole_numbers['CUST_ID'] AS BIGINT) AS cust_id,
       try_cast(whole_numbers['EMP_ID'] AS BIGINT) AS emp_id,
       try_cast(whole_numbers['PROD_ID'] AS BIGINT) AS prod_id,
       try_cast(whole_numbers['ORDER_ID'] AS BIGINT) AS order_id,
       try_cast(whole_numbers['SHIP_NO'] AS BIGINT) AS ship_no,
       try_cast(whole_numbers['STOCK'] AS BIGINT) AS stock,
       try_cast(cents['AMOUNT'] AS DECIMAL(18, 2)) AS amount,
       try_cast(cents['PRICE'] AS DECIMAL(18, 2)) AS price,
       try_cast(cents['FREIGHT'] AS DECIMAL(14, 2)) AS freight,
       texts['NAME'] AS name,
       texts['CITY'] AS city,
       texts['PHONE'] AS phone,
       texts['EMP_NAME'] AS emp_name,
       texts['DEPT'] AS dept,
       texts['PROD_NAME'] AS prod_name,
       texts['CUST_NAME'] AS cust_name,
       texts['SIGNED_BY'] AS signed_by,
       texts['TRACK_NO'] AS track_no,
       dates['DOJ']::DATE AS doj,
       dates['ORDER_DT']::DATE AS order_dt,
       dates['SHIP_DT']::DATE AS ship_dt,
       logicals['ACTIVE']::BOOLEAN AS active,
       logicals['PAID']::BOOLEAN AS paid,
       logicals['INSURED']::BOOLEAN AS insured
FROM by_name
