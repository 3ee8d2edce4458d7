SELECT a.area_code, a.evi_main_avg, a.dri_avg, a.cluster_label AS series, c.evi_avg_cut AS evi_cut,
       c.dri_avg_cut AS dri_cut, a.method_agreement = 'Different' AS is_divergent
FROM agreement a CROSS JOIN avg_cuts c
