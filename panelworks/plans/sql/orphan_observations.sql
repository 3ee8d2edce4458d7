SELECT area_code, indicator_code, year, value, source, release_id, reported_at, reason FROM (
    SELECT o.*, CASE WHEN o.area_code NOT IN (SELECT area_code FROM areas) THEN 'unknown_area'
                     WHEN o.indicator_code NOT IN (SELECT indicator_code FROM indicators) THEN 'unknown_indicator'
                     WHEN o.year NOT BETWEEN 2015 AND 2025 THEN 'year_outside_grid' END AS reason
    FROM observations o
) WHERE reason IS NOT NULL
