SELECT indicator_group, indicator_code, indicator_name, count(*) AS total_rows,
       count(*) FILTER (WHERE value_cleaned IS NULL) AS missing_after_cleaning,
       count(*) FILTER (WHERE was_imputed) AS imputed_values,
       (count(*) - count(*) FILTER (WHERE value_cleaned IS NULL)) / count(*) AS clean_coverage_rate
FROM clean GROUP BY indicator_group, indicator_code, indicator_name
