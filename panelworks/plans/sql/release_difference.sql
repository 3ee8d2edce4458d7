, releases AS (
    SELECT release_id, lag(release_id) OVER (ORDER BY release_id) AS previous_release_id FROM (SELECT DISTINCT release_id FROM observations)
),
numbered AS (
    SELECT release_id, area_code, indicator_code, year,
           row_number() OVER (PARTITION BY release_id, area_code, indicator_code, year) AS copy
    FROM observations
),
repeated AS (
    SELECT r.release_id, count(*) AS n FROM releases r
    JOIN numbered a ON a.release_id = r.release_id
    JOIN numbered b ON b.release_id = r.previous_release_id AND a.area_code = b.area_code AND a.indicator_code = b.indicator_code
                   AND a.year = b.year AND a.copy = b.copy
    GROUP BY r.release_id
),
sizes AS (SELECT release_id, count(*) AS n FROM observations GROUP BY release_id)
SELECT r.release_id, r.previous_release_id, s.n AS delivered_rows, coalesce(x.n, 0) AS repeated_rows, s.n - coalesce(x.n, 0) AS added_rows,
       coalesce(p.n, 0) - coalesce(x.n, 0) AS dropped_rows
FROM releases r JOIN sizes s ON r.release_id = s.release_id
LEFT JOIN sizes p ON r.previous_release_id = p.release_id LEFT JOIN repeated x ON r.release_id = x.release_id
