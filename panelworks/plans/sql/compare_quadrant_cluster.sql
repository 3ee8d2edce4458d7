SELECT CAST(row_number() OVER (ORDER BY risk_gap_avg DESC NULLS LAST, area_code) AS INTEGER) AS position, *
FROM comparison
