SELECT year, from_quadrant, to_quadrant, count(*) AS area_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year, from_quadrant) AS share
FROM (
    WITH medians AS (
        SELECT year, median(evi_main) AS evi_cut, median(dri) AS dri_cut FROM area_index WHERE NOT is_benchmark GROUP BY year
    ),
    quadrants AS (
        SELECT a.area_code, a.year,
               CASE WHEN evi_main >= evi_cut THEN 'High' ELSE 'Low' END || ' vulnerability + ' ||
               CASE WHEN dri >= dri_cut THEN 'High' ELSE 'Low' END || ' readiness' AS quadrant
        FROM area_index a JOIN medians m ON a.year = m.year
        WHERE NOT a.is_benchmark AND evi_main IS NOT NULL AND dri IS NOT NULL
    )
    SELECT t.year, b.quadrant AS from_quadrant, t.quadrant AS to_quadrant
    FROM quadrants t JOIN quadrants b ON t.area_code = b.area_code AND b.year = t.year - 1
)
GROUP BY year, from_quadrant, to_quadrant
