SELECT region, readiness_quadrant, area_count, area_count / sum(area_count) OVER (PARTITION BY region) AS share FROM (
    SELECT a.region, qm.readiness_quadrant, count(*) AS area_count
    FROM qm LEFT JOIN areas a ON qm.area_code = a.area_code
    WHERE qm.sample_role = 'Sample' GROUP BY a.region, qm.readiness_quadrant)
