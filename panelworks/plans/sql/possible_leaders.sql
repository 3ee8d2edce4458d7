, lines AS (
    SELECT year, area_code, area_name, evi_main - dri AS a, srv_emp_n - evi_main AS b FROM evi
    WHERE evi_main IS NOT NULL AND dri IS NOT NULL AND srv_emp_n IS NOT NULL
),
ranges AS (
    SELECT x.year, x.area_code, x.area_name, x.a, x.b,
           greatest(0, coalesce(max((y.a - x.a) / (x.b - y.b)) FILTER (y.b < x.b), 0)) AS from_weight,
           least(1, coalesce(min((x.a - y.a) / (y.b - x.b)) FILTER (y.b > x.b), 1)) AS to_weight
    FROM lines x JOIN lines y ON x.year = y.year
    GROUP BY x.year, x.area_code, x.area_name, x.a, x.b
    HAVING NOT bool_or(y.b = x.b AND y.a > x.a)
)
SELECT year, area_code, area_name, from_weight, to_weight, a + b * from_weight AS gap_from, a + b * to_weight AS gap_to
FROM ranges WHERE to_weight - from_weight > 1e-9
