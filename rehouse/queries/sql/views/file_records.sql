SELECT origin, file_id, site_id, uploaded_at, table_name, rec_no,
       substr(digits, 2 * (header_length + (rec_no - 1) * record_length) + 1, 2 * record_length) AS record,
       NOT starts_with(record, '2A') AS is_live
FROM (SELECT * EXCLUDE (byte), unnest(range(1, n_records + 1)) AS rec_no FROM readable_files)
