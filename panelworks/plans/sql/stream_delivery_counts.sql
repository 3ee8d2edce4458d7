SELECT release_id, count(*) AS delivered_rows, count(*) FILTER (WHERE value_num IS NULL) AS missing_value_rows,
       count(*) FILTER (WHERE NOT (area_code IN (SELECT area_code FROM areas)
                                   AND indicator_code IN (SELECT indicator_code FROM indicators)
                                   AND year BETWEEN 2015 AND 2025)) AS orphan_rows,
       count(DISTINCT area_code) AS distinct_areas
FROM coerced
GROUP BY release_id
