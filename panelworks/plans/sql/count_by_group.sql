SELECT indicator_group, count(*) AS row_count FROM clean GROUP BY indicator_group
