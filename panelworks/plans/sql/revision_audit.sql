SELECT k.area_code, k.indicator_code, k.year, count(*) AS delivered_rows,
       count(DISTINCT k.release_id) AS distinct_releases, count(DISTINCT k.value_num) AS distinct_values,
       max(k.value_num) - min(k.value_num) AS value_spread, min(k.reported_at) AS first_reported_at,
       max(k.reported_at) AS last_reported_at, any_value(c.value) AS current_value
FROM kept k JOIN current_obs c ON k.area_code = c.area_code AND k.indicator_code = c.indicator_code AND k.year = c.year
GROUP BY k.area_code, k.indicator_code, k.year HAVING count(*) >= 2
