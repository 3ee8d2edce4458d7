SELECT 'core_long' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'area_year_index', count(*) FROM area_index
UNION ALL SELECT 'area_clusters', count(*) FROM points
