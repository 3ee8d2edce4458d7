SELECT area_code, indicator_code,
       count(*) FILTER (WHERE missing_position = 'not_missing') AS observed,
       count(*) FILTER (WHERE missing_position = 'missing_checked') AS unfillable,
       count(*) FILTER (WHERE missing_position = 'middle_of_series') AS filled_middle,
       count(*) FILTER (WHERE missing_position = 'end_of_series') AS filled_end,
       min(year) FILTER (WHERE value_original IS NOT NULL) AS first_observed_year,
       CAST(coalesce(max(run_len), 0) AS INTEGER) AS max_fill_run
FROM (
    SELECT g.*, CASE WHEN was_imputed
                     THEN count(*) OVER (PARTITION BY area_code, indicator_code, was_imputed, grp) END AS run_len
    FROM (
        SELECT c.*, year - row_number() OVER (PARTITION BY area_code, indicator_code, was_imputed ORDER BY year) AS grp
        FROM clean c
    ) g
) r
GROUP BY area_code, indicator_code
