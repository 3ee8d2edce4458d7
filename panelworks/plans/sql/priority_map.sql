SELECT q.area_code, q.area_name, q.risk_gap, q.readiness_quadrant AS quadrant_2024, a.cluster_label, a.method_agreement,
       CAST(g.years AS INTEGER) AS positive_gap_years,
       CASE WHEN q.evi_main IS NULL OR q.dri IS NULL THEN NULL
            WHEN q.readiness_quadrant = 'High vulnerability + Low readiness' AND g.years = 10 THEN 'first priority'
            WHEN q.readiness_quadrant = 'High vulnerability + Low readiness' THEN 'warning'
            WHEN q.readiness_quadrant = 'High vulnerability + High readiness' THEN 'buffer'
            WHEN q.readiness_quadrant = 'Low vulnerability + High readiness' THEN 'strong'
            ELSE 'early stage' END AS priority,
       q.readiness_quadrant LIKE 'High vulnerability%' AND coalesce(a.cluster_label LIKE 'Low vulnerability%', false) AS is_understated
FROM qm q
LEFT JOIN agreement a ON q.area_code = a.area_code
LEFT JOIN (SELECT area_code, count(*) FILTER (WHERE risk_gap > 0) AS years FROM area_index GROUP BY area_code) g
       ON q.area_code = g.area_code
WHERE NOT q.is_benchmark
