SELECT area_code, evi_main_avg, dri_avg,
       CASE WHEN evi_main_avg >= evi_avg_cut THEN 'High vulnerability' ELSE 'Low vulnerability' END || ' + ' ||
       CASE WHEN dri_avg >= dri_avg_cut THEN 'High readiness' ELSE 'Low readiness' END AS avg_readiness_quadrant
FROM points CROSS JOIN avg_cuts
