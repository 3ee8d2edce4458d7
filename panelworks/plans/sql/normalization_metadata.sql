SELECT v.variable, v.min_value, v.max_value, 'min-max' AS normalization, i.direction, v.index_use FROM (
    SELECT 'ind_emp' AS variable, lo_ind_emp AS min_value, hi_ind_emp AS max_value, 'evi_main' AS index_use FROM bounds
    UNION ALL SELECT 'agr_emp', lo_agr_emp, hi_agr_emp, 'evi_main' FROM bounds
    UNION ALL SELECT 'srv_emp', lo_srv_emp, hi_srv_emp, 'evi_robust' FROM bounds
    UNION ALL SELECT 'unemp', lo_unemp, hi_unemp, 'evi_main' FROM bounds
    UNION ALL SELECT 'youth_unemp', lo_youth_unemp, hi_youth_unemp, 'evi_main' FROM bounds
    UNION ALL SELECT 'net_user', lo_net_user, hi_net_user, 'dri' FROM bounds
    UNION ALL SELECT 'mobile_sub', lo_mobile_sub, hi_mobile_sub, 'dri' FROM bounds
    UNION ALL SELECT 'broadband', lo_broadband, hi_broadband, 'dri' FROM bounds
) v LEFT JOIN indicators i ON i.short_name = v.variable
