SELECT file_id, rec_no, field_name, value_text FROM live_cells
