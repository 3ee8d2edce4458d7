SELECT sample_role, readiness_quadrant, count(*) AS area_count FROM qm GROUP BY sample_role, readiness_quadrant
