, widths AS (
    SELECT 'ind_emp' AS variable, hi_ind_emp - lo_ind_emp AS width FROM bounds
    UNION ALL SELECT 'agr_emp' AS variable, hi_agr_emp - lo_agr_emp AS width FROM bounds
    UNION ALL SELECT 'srv_emp' AS variable, hi_srv_emp - lo_srv_emp AS width FROM bounds
    UNION ALL SELECT 'unemp' AS variable, hi_unemp - lo_unemp AS width FROM bounds
    UNION ALL SELECT 'youth_unemp' AS variable, hi_youth_unemp - lo_youth_unemp AS width FROM bounds
    UNION ALL SELECT 'net_user' AS variable, hi_net_user - lo_net_user AS width FROM bounds
    UNION ALL SELECT 'mobile_sub' AS variable, hi_mobile_sub - lo_mobile_sub AS width FROM bounds
    UNION ALL SELECT 'broadband' AS variable, hi_broadband - lo_broadband AS width FROM bounds
),
pair_slopes AS (
    SELECT a.area_code, a.indicator_code, (b.value_original - a.value_original) / (b.year - a.year) AS slope
    FROM clean a JOIN clean b ON a.area_code = b.area_code AND a.indicator_code = b.indicator_code AND a.year < b.year
    WHERE a.value_original IS NOT NULL AND b.value_original IS NOT NULL
),
trends AS (SELECT area_code, indicator_code, median(slope) AS slope FROM pair_slopes GROUP BY ALL),
series AS (
    SELECT area_code, indicator_code, short_name AS variable, CAST(count(value_original) AS INTEGER) AS observed_years FROM clean GROUP BY ALL
)
SELECT s.area_code, s.indicator_code, s.variable, s.observed_years, t.slope, CASE WHEN w.width > 0 THEN t.slope / w.width END AS scaled_slope
FROM series s LEFT JOIN trends t ON s.area_code = t.area_code AND s.indicator_code = t.indicator_code LEFT JOIN widths w ON s.variable = w.variable
