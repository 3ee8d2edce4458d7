SELECT t.area_code, t.area_name, t.is_benchmark, t.year, t.evi_main - b.evi_main AS evi_change, t.dri - b.dri AS dri_change,
       t.risk_gap - b.risk_gap AS risk_gap_change
FROM area_index t LEFT JOIN area_index b ON t.area_code = b.area_code AND b.year = t.year - 1
