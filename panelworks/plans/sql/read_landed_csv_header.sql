SELECT * EXCLUDE (has_header) FROM landed_good WHERE has_header
