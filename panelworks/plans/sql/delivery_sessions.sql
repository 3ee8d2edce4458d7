, stepped AS (
    SELECT area_code, reported_at, value_num,
           CASE WHEN reported_at - lag(reported_at) OVER (PARTITION BY area_code ORDER BY reported_at) <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
    FROM coerced
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY area_code ORDER BY reported_at RANGE UNBOUNDED PRECEDING) AS session FROM stepped
)
SELECT area_code, min(reported_at) AS session_start, max(reported_at) AS session_end, count(*) AS delivered_rows,
       count(*) FILTER (value_num IS NULL) AS missing_value_rows
FROM numbered GROUP BY area_code, session
