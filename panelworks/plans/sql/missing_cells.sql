SELECT year, area_code, area_name, is_benchmark, indicator_group, indicator_code, indicator_name
FROM panel WHERE year BETWEEN 2015 AND 2024 AND value IS NULL
