SELECT area_code, area_name, is_benchmark, indicator_code, indicator_name, indicator_group, year, source,
       value_original, was_missing_originally, value_cleaned, was_imputed, impute_method, missing_position,
       latest_year_in_series, imputation_assumption FROM clean
