SELECT DISTINCT emp_id, emp_name, dept_name, doj, active
FROM (
    SELECT *, nullif(first(dept) OVER (PARTITION BY lower(dept) ORDER BY rec_seq), '') AS dept_name FROM stg_employees
)
WHERE rec_seq IN (SELECT kept_rec_seq FROM validated_rows WHERE table_name = 'employees')
