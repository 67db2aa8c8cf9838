SELECT DISTINCT table_name, rec_seq, column_name, site_id, key_value, value AS bad_value FROM rule_breaches
