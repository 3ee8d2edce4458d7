, known_codes AS (
    SELECT 'area' AS kind, area_code AS code, upper(regexp_replace(area_code, '^\s+|\s+$', '', 'g')) AS plain FROM areas
    UNION
    SELECT 'indicator', indicator_code, upper(regexp_replace(indicator_code, '^\s+|\s+$', '', 'g')) FROM indicators
),
fits AS (
    SELECT kind, plain, min(code) AS code FROM known_codes GROUP BY kind, plain HAVING count(*) = 1
),
mended AS (
    SELECT c.* EXCLUDE (area_code, indicator_code), c.area_code AS old_area, c.indicator_code AS old_indicator,
           CASE WHEN c.area_code IN (SELECT area_code FROM areas) THEN c.area_code ELSE coalesce(a.code, c.area_code) END AS area_code,
           CASE WHEN c.indicator_code IN (SELECT indicator_code FROM indicators) THEN c.indicator_code
                ELSE coalesce(i.code, c.indicator_code) END AS indicator_code
    FROM coerced c
    LEFT JOIN fits a ON a.kind = 'area' AND a.plain = upper(regexp_replace(c.area_code, '^\s+|\s+$', '', 'g'))
    LEFT JOIN fits i ON i.kind = 'indicator' AND i.plain = upper(regexp_replace(c.indicator_code, '^\s+|\s+$', '', 'g'))
),
after_repair AS (
    SELECT m.*, row_number() OVER (
               PARTITION BY area_code, indicator_code, year ORDER BY reported_at DESC, release_id DESC, value DESC NULLS LAST) AS _rn,
           count(*) FILTER (area_code <> old_area OR indicator_code <> old_indicator) OVER (
               PARTITION BY area_code, indicator_code, year) AS repaired_rows
    FROM mended m
    WHERE area_code IN (SELECT area_code FROM areas) AND indicator_code IN (SELECT indicator_code FROM indicators)
      AND year BETWEEN 2015 AND 2025
)
SELECT r.area_code, r.indicator_code, r.year, r.repaired_rows, c.value AS value_before, r.value_num AS value_after,
       CASE WHEN c.value IS NOT DISTINCT FROM r.value_num THEN 'none' WHEN c.value IS NULL THEN 'filled'
            WHEN r.value_num IS NULL THEN 'emptied' ELSE 'replaced' END AS effect
FROM after_repair r LEFT JOIN current_obs c
  ON r.area_code = c.area_code AND r.indicator_code = c.indicator_code AND r.year = c.year
WHERE r._rn = 1 AND r.repaired_rows > 0
