SELECT 'ind_emp_n' AS variable, min(ind_emp_n) AS min, max(ind_emp_n) AS max, count(*) FILTER (WHERE ind_emp_n IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'agr_emp_n' AS variable, min(agr_emp_n) AS min, max(agr_emp_n) AS max, count(*) FILTER (WHERE agr_emp_n IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'srv_emp_n' AS variable, min(srv_emp_n) AS min, max(srv_emp_n) AS max, count(*) FILTER (WHERE srv_emp_n IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'unemp_n' AS variable, min(unemp_n) AS min, max(unemp_n) AS max, count(*) FILTER (WHERE unemp_n IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'youth_unemp_n' AS variable, min(youth_unemp_n) AS min, max(youth_unemp_n) AS max, count(*) FILTER (WHERE youth_unemp_n IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'net_user_n' AS variable, min(net_user_n) AS min, max(net_user_n) AS max, count(*) FILTER (WHERE net_user_n IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'mobile_sub_n' AS variable, min(mobile_sub_n) AS min, max(mobile_sub_n) AS max, count(*) FILTER (WHERE mobile_sub_n IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'broadband_n' AS variable, min(broadband_n) AS min, max(broadband_n) AS max, count(*) FILTER (WHERE broadband_n IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'evi_main' AS variable, min(evi_main) AS min, max(evi_main) AS max, count(*) FILTER (WHERE evi_main IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'evi_robust_010' AS variable, min(evi_robust_010) AS min, max(evi_robust_010) AS max, count(*) FILTER (WHERE evi_robust_010 IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'evi_robust_020' AS variable, min(evi_robust_020) AS min, max(evi_robust_020) AS max, count(*) FILTER (WHERE evi_robust_020 IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'dri' AS variable, min(dri) AS min, max(dri) AS max, count(*) FILTER (WHERE dri IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'risk_gap' AS variable, min(risk_gap) AS min, max(risk_gap) AS max, count(*) FILTER (WHERE risk_gap IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'risk_gap_robust_010' AS variable, min(risk_gap_robust_010) AS min, max(risk_gap_robust_010) AS max, count(*) FILTER (WHERE risk_gap_robust_010 IS NULL) AS missing FROM indexed_all
UNION ALL SELECT 'risk_gap_robust_020' AS variable, min(risk_gap_robust_020) AS min, max(risk_gap_robust_020) AS max, count(*) FILTER (WHERE risk_gap_robust_020 IS NULL) AS missing FROM indexed_all
