SELECT o.release_id, o.area_code, count(*) AS late_rows,
       CAST(max(floor((epoch_us(o.reported_at) - epoch_us(CAST(d.day AS TIMESTAMPTZ))) / 86400000000)) AS INTEGER) AS max_delay_days
FROM observations o JOIN (
    SELECT release_id, min(CAST(timezone('UTC', reported_at) AS DATE)) AS day FROM observations GROUP BY release_id
) d ON o.release_id = d.release_id
WHERE o.reported_at >= CAST(d.day AS TIMESTAMPTZ) + INTERVAL 14 DAY
GROUP BY o.release_id, o.area_code
