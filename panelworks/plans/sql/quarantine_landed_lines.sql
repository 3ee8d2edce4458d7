SELECT file_name, line_no, reason, line FROM landed_rows WHERE reason IS NOT NULL
