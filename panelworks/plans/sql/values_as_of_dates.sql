, instants AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2016-02-01 00:00:00+00', TIMESTAMPTZ '2027-01-01 00:00:00+00', INTERVAL 1 MONTH)) AS as_of
),
held AS (
    SELECT i.as_of, k.*, row_number() OVER (
        PARTITION BY i.as_of, area_code, indicator_code, year ORDER BY reported_at DESC, release_id DESC, k.value DESC NULLS LAST) AS _rn
    FROM instants i JOIN (SELECT DISTINCT * FROM kept) k ON k.reported_at < i.as_of
)
SELECT h.as_of, h.indicator_code, h.year, count(h.value_num) AS known_areas, count(*) FILTER (h.value_num = c.value) AS final_areas,
       avg(h.value_num) AS mean_value
FROM held h JOIN current_obs c ON h.area_code = c.area_code AND h.indicator_code = c.indicator_code AND h.year = c.year
WHERE h._rn = 1
GROUP BY h.as_of, h.indicator_code, h.year
