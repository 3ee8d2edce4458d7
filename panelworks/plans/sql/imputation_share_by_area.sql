SELECT area_code, area_name, is_benchmark, year, count(*) FILTER (WHERE was_imputed) AS imputed_inputs,
       count(*) FILTER (WHERE value_cleaned IS NULL) AS missing_inputs,
       count(*) FILTER (WHERE was_imputed) / count(*) AS imputed_share
FROM clean GROUP BY area_code, area_name, is_benchmark, year
