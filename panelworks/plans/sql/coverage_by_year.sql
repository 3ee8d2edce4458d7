SELECT year, count(*) AS total_data_points, count(value) AS available_data_points,
       count(*) - count(value) AS missing_data_points, count(value) / count(*) AS year_coverage_rate
FROM panel GROUP BY year
