SELECT CAST(row_number() OVER (ORDER BY mobile_sub DESC, area_code, year) AS INTEGER) AS position,
       area_code, area_name, year, mobile_sub, mobile_sub_n
FROM scaled WHERE mobile_sub IS NOT NULL ORDER BY mobile_sub DESC, area_code, year LIMIT 15
