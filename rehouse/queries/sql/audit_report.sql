WITH texts AS (
    SELECT report_id,
           ['Execution Date: ' || coalesce(start_time, 'N/A'),
            'Status: ' || if(len(errors) = 0, 'SUCCESS', 'COMPLETED WITH ERRORS')]
           || [format('{} | {} | {}', l.table_name, l.n_rows, replace(l.status, '✅', '[OK]')) FOR l IN loads]
           || if(len(issues) = 0, ['[PASS] No data quality issues found.'], [
               regexp_replace(concat('[', upper(i['table']), '] ', i.type, ': ', i.details), '[^\x00-\xFF]', '?', 'g')
               FOR i IN issues
           ]) AS lines
    FROM readable_reports
)
SELECT report_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM texts
