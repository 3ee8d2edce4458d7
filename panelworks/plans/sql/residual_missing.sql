SELECT area_code, area_name, is_benchmark, indicator_code, indicator_name, indicator_group, year, missing_position
FROM clean WHERE value_cleaned IS NULL
