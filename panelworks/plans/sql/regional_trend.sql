SELECT a.region, x.year, avg(x.evi_main) AS avg_evi, avg(x.dri) AS avg_dri, avg(x.risk_gap) AS avg_risk_gap,
       count(*) AS area_count
FROM area_index x LEFT JOIN areas a ON x.area_code = a.area_code
WHERE NOT x.is_benchmark GROUP BY a.region, x.year
