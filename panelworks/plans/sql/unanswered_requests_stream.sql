SELECT f.response_id, f.area_code, f.indicator_code, f.attempt, f.fetched_at, f.err AS error
FROM (SELECT DISTINCT a.*, r.fetched_at FROM api_attempts a JOIN api_responses r ON a.response_id = r.response_id) f
WHERE NOT f.ok AND NOT EXISTS (
    SELECT 1 FROM api_attempts v JOIN api_responses r ON v.response_id = r.response_id
    WHERE v.ok AND v.area_code = f.area_code AND v.indicator_code = f.indicator_code
      AND r.fetched_at > f.fetched_at AND r.fetched_at <= f.fetched_at + INTERVAL 10 MINUTE)
