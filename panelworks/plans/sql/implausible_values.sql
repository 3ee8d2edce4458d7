SELECT c.area_code, c.indicator_code, c.year, c.value, i.unit, c.release_id,
       CASE WHEN c.value < 0 THEN 'negative' ELSE 'above_100' END AS reason,
       coalesce(c.year BETWEEN 2015 AND 2024 AND (c.value = b.lo OR c.value = b.hi), false) AS sets_bound
FROM current_obs c
JOIN indicators i ON c.indicator_code = i.indicator_code
LEFT JOIN (
    SELECT unnest(['ind_emp', 'agr_emp', 'srv_emp', 'unemp', 'youth_unemp', 'net_user', 'mobile_sub', 'broadband']) AS variable,
           unnest([lo_ind_emp, lo_agr_emp, lo_srv_emp, lo_unemp, lo_youth_unemp, lo_net_user, lo_mobile_sub, lo_broadband]) AS lo,
           unnest([hi_ind_emp, hi_agr_emp, hi_srv_emp, hi_unemp, hi_youth_unemp, hi_net_user, hi_mobile_sub, hi_broadband]) AS hi
    FROM bounds
) b ON b.variable = i.short_name
WHERE c.value < 0 OR (i.unit = 'percent' AND c.value > 100)
