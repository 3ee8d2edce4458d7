SELECT area_code, indicator_code, year, value, source, release_id, reported_at, key_rows FROM (
    SELECT o.*, count(*) OVER (PARTITION BY area_code, indicator_code, year) AS key_rows FROM observations o
) WHERE key_rows > 1
