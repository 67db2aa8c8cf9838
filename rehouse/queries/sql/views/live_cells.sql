SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY rec_no) AS live_no
FROM record_cells
WHERE origin = 'upload' AND is_live
