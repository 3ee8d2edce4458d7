SELECT area_code, year, variable, index_name, contribution, CASE WHEN total <> 0 THEN contribution / total END AS share
FROM (
    SELECT area_code, year, 'ind_emp' AS variable, 'evi_main' AS index_name, CAST(0.30 AS DOUBLE) * ind_emp_n AS contribution, evi_main AS total FROM indexed
    UNION ALL SELECT area_code, year, 'agr_emp' AS variable, 'evi_main' AS index_name, CAST(0.20 AS DOUBLE) * agr_emp_n AS contribution, evi_main AS total FROM indexed
    UNION ALL SELECT area_code, year, 'unemp' AS variable, 'evi_main' AS index_name, CAST(0.25 AS DOUBLE) * unemp_n AS contribution, evi_main AS total FROM indexed
    UNION ALL SELECT area_code, year, 'youth_unemp' AS variable, 'evi_main' AS index_name, CAST(0.25 AS DOUBLE) * youth_unemp_n AS contribution, evi_main AS total FROM indexed
    UNION ALL SELECT area_code, year, 'net_user' AS variable, 'dri' AS index_name, CAST(1.0 / 3 AS DOUBLE) * net_user_n AS contribution, dri AS total FROM indexed
    UNION ALL SELECT area_code, year, 'mobile_sub' AS variable, 'dri' AS index_name, CAST(1.0 / 3 AS DOUBLE) * mobile_sub_n AS contribution, dri AS total FROM indexed
    UNION ALL SELECT area_code, year, 'broadband' AS variable, 'dri' AS index_name, CAST(1.0 / 3 AS DOUBLE) * broadband_n AS contribution, dri AS total FROM indexed
)
