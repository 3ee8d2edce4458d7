SELECT CAST(row_number() OVER (ORDER BY s.evi_main DESC NULLS LAST, s.area_code) AS INTEGER) AS position,
       s.area_code, s.area_name, s.is_benchmark, s.evi_main, c.evi_cut AS sample_median,
       CASE WHEN s.evi_main IS NOT NULL THEN printf('%.2f', round(s.evi_main, 2)) END AS label,
       coalesce(a.method_agreement = 'Different', false) AS is_divergent
FROM snap s CROSS JOIN cuts c LEFT JOIN agreement a ON s.area_code = a.area_code
