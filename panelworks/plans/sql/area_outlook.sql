, past AS (
    SELECT a.area_code, a.year, a.evi_main AS x, a.dri AS y, b.evi_main - a.evi_main AS evi_change, b.dri - a.dri AS dri_change
    FROM area_index a JOIN area_index b ON a.area_code = b.area_code AND b.year = a.year + 5
    WHERE a.year BETWEEN 2015 AND 2019 AND a.evi_main + a.dri + b.evi_main + b.dri IS NOT NULL
),
matched AS (
    SELECT s.area_code, p.area_code AS twin, p.year, p.evi_change, p.dri_change,
           sqrt((s.evi_main - p.x) * (s.evi_main - p.x) + (s.dri - p.y) * (s.dri - p.y)) AS distance
    FROM snap s JOIN past p ON s.area_code <> p.area_code WHERE s.evi_main IS NOT NULL AND s.dri IS NOT NULL
),
nearest AS (
    SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY area_code ORDER BY distance, twin, year) AS _rn FROM matched m) WHERE _rn = 1
)
SELECT s.area_code, s.area_name, s.risk_gap, n.twin AS twin_area_code, n.year AS twin_year, n.distance, n.evi_change, n.dri_change,
       s.risk_gap + n.evi_change - n.dri_change AS outlook_gap
FROM snap s LEFT JOIN nearest n ON s.area_code = n.area_code WHERE NOT s.is_benchmark
