SELECT a.region, p.indicator_group, p.year, grouping(a.region) = 1 AS all_regions, grouping(p.indicator_group) = 1 AS all_groups,
       grouping(p.year) = 1 AS all_years, count(*) AS total_data_points, count(p.value) AS available_data_points,
       count(p.value) / count(*) AS coverage_rate, count(DISTINCT CASE WHEN p.value IS NOT NULL THEN p.area_code END) AS reporting_areas
FROM panel p JOIN areas a ON p.area_code = a.area_code
GROUP BY CUBE (a.region, p.indicator_group, p.year)
