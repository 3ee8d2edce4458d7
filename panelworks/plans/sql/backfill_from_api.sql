SELECT area_code, indicator_code, year, feed_value, api_value, value_cleaned,
       CASE WHEN feed_value IS NOT NULL THEN 'feed' WHEN api_value IS NOT NULL THEN 'api'
            WHEN value_cleaned IS NOT NULL THEN 'ffill' ELSE 'none' END AS value_origin
FROM (
    SELECT c.area_code, c.indicator_code, c.year, c.value_original AS feed_value, a.api_value,
           last_value(coalesce(c.value_original, a.api_value) IGNORE NULLS) OVER (
               PARTITION BY c.area_code, c.indicator_code ORDER BY c.year
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value_cleaned
    FROM clean c
    LEFT JOIN (
        SELECT r.area_code, r.indicator_code, TRY_CAST(json_extract_string(rec.value, '$.date') AS INTEGER) AS year,
               max(TRY_CAST(json_extract(rec.value, '$.value') AS DOUBLE)) AS api_value
        FROM (
            SELECT area_code, indicator_code, arg_min(response_id, attempt) AS response_id
            FROM api_attempts WHERE ok GROUP BY area_code, indicator_code
        ) f
        JOIN api_responses r ON r.response_id = f.response_id
        CROSS JOIN json_each(json_extract(r.body, '$[1]')) AS rec
        WHERE json_type(json_extract(r.body, '$[1]')) = 'ARRAY'
        GROUP BY ALL
    ) a ON c.area_code = a.area_code AND c.indicator_code = a.indicator_code AND c.year = a.year
)
