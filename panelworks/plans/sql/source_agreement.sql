, by_source AS (
    SELECT area_code, indicator_code, year, source, value_num AS value FROM (
        SELECT k.*, row_number() OVER (
            PARTITION BY area_code, indicator_code, year, source
            ORDER BY reported_at DESC, release_id DESC, value DESC NULLS LAST) AS _rn
        FROM kept k WHERE source IS NOT NULL)
    WHERE _rn = 1 AND value_num IS NOT NULL
)
SELECT a.indicator_code, a.source AS source_a, b.source AS source_b, count(*) AS shared_cells,
       count(*) FILTER (a.value = b.value) AS equal_cells, avg(a.value - b.value) AS mean_difference,
       avg(abs(a.value - b.value)) AS mean_abs_difference
FROM by_source a JOIN by_source b
  ON a.area_code = b.area_code AND a.indicator_code = b.indicator_code AND a.year = b.year AND a.source < b.source
GROUP BY a.indicator_code, a.source, b.source
