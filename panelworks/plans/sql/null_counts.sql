UNPIVOT (SELECT count(*) FILTER (WHERE area_code IS NULL) AS area_code,
    count(*) FILTER (WHERE area_name IS NULL) AS area_name, count(*) FILTER (WHERE is_benchmark IS NULL) AS is_benchmark,
    count(*) FILTER (WHERE year IS NULL) AS year, count(*) FILTER (WHERE ind_emp IS NULL) AS ind_emp,
    count(*) FILTER (WHERE agr_emp IS NULL) AS agr_emp, count(*) FILTER (WHERE srv_emp IS NULL) AS srv_emp,
    count(*) FILTER (WHERE unemp IS NULL) AS unemp, count(*) FILTER (WHERE youth_unemp IS NULL) AS youth_unemp,
    count(*) FILTER (WHERE net_user IS NULL) AS net_user, count(*) FILTER (WHERE mobile_sub IS NULL) AS mobile_sub,
    count(*) FILTER (WHERE broadband IS NULL) AS broadband FROM wide)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
