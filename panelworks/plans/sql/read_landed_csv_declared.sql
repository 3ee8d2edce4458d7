SELECT * EXCLUDE (has_header) FROM landed_good WHERE NOT has_header
