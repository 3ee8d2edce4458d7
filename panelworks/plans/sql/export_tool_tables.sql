SELECT t.table_name, h.with_header, t.data_rows FROM (
    SELECT 'core_long' AS table_name, count(*) AS data_rows FROM clean
    UNION ALL SELECT 'area_year_index', count(*) FROM area_index
    UNION ALL SELECT 'area_clusters', count(*) FROM points
) t CROSS JOIN (SELECT true AS with_header UNION ALL SELECT false) h
