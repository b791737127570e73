SELECT * EXCLUDE (export_id, line_no) FROM imported
