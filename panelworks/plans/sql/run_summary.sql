SELECT 'run' AS run_id,
       (SELECT count(*) FROM areas) AS area_count,
       (SELECT count(*) FROM indicators) AS indicator_count,
       (SELECT count(*) FROM observations) AS raw_rows,
       (SELECT count(*) FROM observations) - (SELECT count(*) FROM kept) AS orphan_rows,
       (SELECT count(*) FROM (SELECT count(*) OVER (PARTITION BY area_code, indicator_code, year) AS n FROM observations) WHERE n > 1)
           AS duplicate_key_rows,
       (SELECT count(*) FROM (SELECT area_code, indicator_code FROM api_attempts GROUP BY 1, 2 HAVING NOT bool_or(ok)))
           AS failed_requests,
       (SELECT count(*) FROM panel) AS panel_rows,
       (SELECT count(*) FROM clean) AS core_rows,
       (SELECT count(*) FROM panel WHERE year BETWEEN 2015 AND 2024 AND value IS NULL) AS missing_in_window,
       (SELECT count(*) FROM clean WHERE was_imputed) AS imputed_cells,
       (SELECT count(*) FROM clean WHERE value_cleaned IS NULL) AS residual_missing_cells,
       (SELECT count(value) / count(*) FROM panel WHERE year = 2025) AS late_year_coverage_rate
