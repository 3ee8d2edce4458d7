SELECT area_code, indicator_code, year, value, reported_at, value_num, value_num IS NULL AS is_missing FROM coerced
