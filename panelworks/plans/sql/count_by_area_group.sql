SELECT area_code, indicator_group, count(*) AS row_count FROM clean GROUP BY area_code, indicator_group
