SELECT CAST(row_number() OVER (ORDER BY area_code, year) AS INTEGER) AS position, area_code, year, evi_main, dri, risk_gap
FROM area_index WHERE area_code IN ('XLA', 'XNH')
