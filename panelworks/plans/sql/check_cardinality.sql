SELECT check_name, actual_rows, expected_rows, actual_rows = expected_rows AS matches FROM (
    SELECT 'raw_in_grid' AS check_name, (SELECT count(*) FROM kept) AS actual_rows,
           (SELECT count(*) FROM areas) * (SELECT count(*) FROM indicators) * 11 AS expected_rows
    UNION ALL SELECT 'grid', (SELECT count(*) FROM grid), (SELECT count(*) FROM areas) * (SELECT count(*) FROM indicators) * 11
    UNION ALL SELECT 'panel', (SELECT count(*) FROM panel), (SELECT count(*) FROM areas) * (SELECT count(*) FROM indicators) * 11
    UNION ALL SELECT 'core', (SELECT count(*) FROM clean),
           (SELECT count(*) FROM areas) * (SELECT count(*) FROM indicators WHERE short_name IS NOT NULL) * 10
)
