SELECT r.area_code, a.area_name,
       CASE WHEN a.area_code IS NOT NULL THEN coalesce(a.is_benchmark, false) END AS is_benchmark,
       r.indicator_code, i.indicator_name, i.indicator_group,
       TRY_CAST(json_extract_string(rec.value, '$.date') AS INTEGER) AS year,
       TRY_CAST(json_extract(rec.value, '$.value') AS DOUBLE) AS value,
       'api' AS source, r.response_id
FROM (
    SELECT area_code, indicator_code, arg_min(response_id, attempt) AS response_id
    FROM api_attempts WHERE ok GROUP BY area_code, indicator_code
) f
JOIN (SELECT DISTINCT response_id, area_code, indicator_code, body FROM api_responses) r ON r.response_id = f.response_id
CROSS JOIN json_each(json_extract(r.body, '$[1]')) AS rec
LEFT JOIN areas a ON r.area_code = a.area_code
LEFT JOIN indicators i ON r.indicator_code = i.indicator_code
WHERE json_type(json_extract(r.body, '$[1]')) = 'ARRAY'
