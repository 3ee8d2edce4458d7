SELECT area_code, area_name, is_benchmark, indicator_code, indicator_name, indicator_group,
       count(*) AS total_years, count(value) AS available_years, count(*) - count(value) AS missing_years_count,
       coalesce(list_sort(list(year) FILTER (WHERE value IS NULL)), []) AS missing_years,
       min(year) FILTER (WHERE value IS NOT NULL) AS first_available_year,
       max(year) FILTER (WHERE value IS NOT NULL) AS latest_available_year,
       count(value) / count(*) AS coverage_rate
FROM panel 
GROUP BY area_code, area_name, is_benchmark, indicator_code, indicator_name, indicator_group
