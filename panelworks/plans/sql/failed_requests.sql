SELECT f.area_code, a.area_name,
       CASE WHEN a.area_code IS NOT NULL THEN coalesce(a.is_benchmark, false) END AS is_benchmark,
       f.indicator_code, i.indicator_name, i.indicator_group, f.error, f.url, f.attempts
FROM (
    SELECT area_code, indicator_code, bool_or(ok) AS any_ok, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
           arg_max(struct_pack(e := err, u := url), attempt).e AS error,
           arg_max(struct_pack(e := err, u := url), attempt).u AS url
    FROM api_attempts GROUP BY area_code, indicator_code
) f
LEFT JOIN areas a ON f.area_code = a.area_code
LEFT JOIN indicators i ON f.indicator_code = i.indicator_code
WHERE NOT f.any_ok
