-- The readable uploads, with their number of live records.
SELECT f.*,
       (SELECT count(*) FROM file_records r WHERE r.origin = f.origin AND r.file_id = f.file_id AND is_live) AS n_live
FROM readable_files f
WHERE origin = 'upload'
