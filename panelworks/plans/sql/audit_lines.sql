SELECT area_code, indicator_code, year, 'imputed' AS kind,
       '- ' || year || ',' || coalesce(area_name, '') || ',' || indicator_code || ',' || coalesce(indicator_name, '') || ',method=ffill' AS line
FROM clean WHERE was_imputed
UNION ALL
SELECT area_code, indicator_code, year, 'still_missing',
       '- ' || year || ',' || coalesce(area_name, '') || ',' || indicator_code || ',' || coalesce(indicator_name, '')
FROM clean WHERE value_cleaned IS NULL
