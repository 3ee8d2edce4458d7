SELECT CAST(row_number() OVER (ORDER BY risk_gap DESC NULLS LAST, area_code) AS INTEGER) AS position,
       area_code, area_name, is_benchmark, risk_gap, coalesce(risk_gap > 0, false) AS is_positive FROM snap
