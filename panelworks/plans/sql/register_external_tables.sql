SELECT 'panel_db' AS database, unnest(['area_clusters', 'area_year_index', 'core_long']) AS table_name
