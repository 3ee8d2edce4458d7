SELECT a.region, p.year, count(*) AS total_data_points, count(p.value) AS available_data_points,
       count(*) - count(p.value) AS missing_data_points, count(p.value) / count(*) AS coverage_rate,
       (count(*) - count(p.value)) / nullif(sum(count(*) - count(p.value)) OVER (PARTITION BY p.year), 0) AS missing_share
FROM panel p JOIN areas a ON p.area_code = a.area_code GROUP BY a.region, p.year
