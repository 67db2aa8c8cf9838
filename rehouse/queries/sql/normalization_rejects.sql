SELECT DISTINCT table_name, rec_seq, key_value, coalesce(reason, 'duplicate_key') AS reason, kept_rec_seq
FROM validated_rows
WHERE rec_seq IS DISTINCT FROM kept_rec_seq
