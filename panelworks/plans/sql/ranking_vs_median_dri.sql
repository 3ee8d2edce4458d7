SELECT CAST(row_number() OVER (ORDER BY s.dri DESC NULLS LAST, s.area_code) AS INTEGER) AS position,
       s.area_code, s.area_name, s.is_benchmark, s.dri, c.dri_cut AS sample_median,
       CASE WHEN s.dri IS NOT NULL THEN printf('%.2f', round(s.dri, 2)) END AS label,
       coalesce(a.method_agreement = 'Different', false) AS is_divergent
FROM snap s CROSS JOIN cuts c LEFT JOIN agreement a ON s.area_code = a.area_code
