, instants AS (
    SELECT area_code, indicator_code, year, reported_at, release_id, value_num AS value FROM (
        SELECT k.*, row_number() OVER (
            PARTITION BY area_code, indicator_code, year, reported_at ORDER BY release_id DESC, value DESC NULLS LAST) AS _rn
        FROM kept k)
    WHERE _rn = 1
),
changes AS (
    SELECT * FROM (
        SELECT i.*, lag(value) OVER cell AS before, row_number() OVER cell AS n
        FROM instants i WINDOW cell AS (PARTITION BY area_code, indicator_code, year ORDER BY reported_at))
    WHERE n = 1 OR before IS DISTINCT FROM value
)
SELECT area_code, indicator_code, year, value, reported_at AS valid_from,
       lead(reported_at) OVER (PARTITION BY area_code, indicator_code, year ORDER BY reported_at) AS valid_to, release_id
FROM changes
