SELECT 'area_code' AS column_name, (SELECT count(*) FROM clean WHERE contains(area_code, ',')) AS rows_with_delimiter
UNION ALL SELECT 'area_name', (SELECT count(*) FROM clean WHERE contains(area_name, ','))
UNION ALL SELECT 'is_benchmark', 0
UNION ALL SELECT 'indicator_code', (SELECT count(*) FROM clean WHERE contains(indicator_code, ','))
UNION ALL SELECT 'indicator_group', (SELECT count(*) FROM clean WHERE contains(indicator_group, ','))
UNION ALL SELECT 'year', 0
UNION ALL SELECT 'value', (SELECT count(*) FROM clean WHERE contains(CAST(value_cleaned AS VARCHAR), ','))
