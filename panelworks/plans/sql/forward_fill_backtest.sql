SELECT e.short_name AS variable, l.year - e.year AS years_carried, count(*) AS pair_count,
       avg(e.value_original - l.value_original) AS mean_error, avg(abs(e.value_original - l.value_original)) AS mean_abs_error,
       avg(abs(e.value_original - l.value_original)) / nullif(any_value(b.hi - b.lo), 0) AS mean_scaled_error
FROM clean e
JOIN clean l ON e.area_code = l.area_code AND e.indicator_code = l.indicator_code AND e.year < l.year
LEFT JOIN (
    SELECT unnest(['ind_emp', 'agr_emp', 'srv_emp', 'unemp', 'youth_unemp', 'net_user', 'mobile_sub', 'broadband']) AS variable,
           unnest([lo_ind_emp, lo_agr_emp, lo_srv_emp, lo_unemp, lo_youth_unemp, lo_net_user, lo_mobile_sub, lo_broadband]) AS lo,
           unnest([hi_ind_emp, hi_agr_emp, hi_srv_emp, hi_unemp, hi_youth_unemp, hi_net_user, hi_mobile_sub, hi_broadband]) AS hi
    FROM bounds
) b ON b.variable = e.short_name
WHERE e.value_original IS NOT NULL AND l.value_original IS NOT NULL
GROUP BY e.short_name, l.year - e.year
