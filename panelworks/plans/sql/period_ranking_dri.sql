SELECT CAST(row_number() OVER (ORDER BY dri DESC NULLS LAST, area_code) AS INTEGER) AS position,
       area_code, area_name, is_benchmark, evi_main, dri, risk_gap FROM snap
