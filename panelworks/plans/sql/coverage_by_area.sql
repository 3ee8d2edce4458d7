SELECT *, CAST(row_number() OVER (ORDER BY is_benchmark, overall_coverage_rate DESC, area_code) AS INTEGER) AS position FROM (
    SELECT area_code, area_name, is_benchmark, count(*) AS total_data_points, count(value) AS available_data_points,
           count(*) - count(value) AS missing_data_points, count(value) / count(*) AS overall_coverage_rate
    FROM panel GROUP BY area_code, area_name, is_benchmark)
