SELECT check_item, service_weight, tolerance_rank_change, max_abs_rank_change, passes,
       bool_and(passes) OVER () AS ranking_stable FROM (
    SELECT 'evi_robust_010' AS check_item, CAST(0.10 AS DOUBLE) AS service_weight, 1 AS tolerance_rank_change,
           CAST(max(abs(rank_change_010)) AS INTEGER) AS max_abs_rank_change,
           coalesce(max(abs(rank_change_010)) <= 1, false) AS passes FROM rv 
    UNION ALL
    SELECT 'evi_robust_020', CAST(0.20 AS DOUBLE), 2, CAST(max(abs(rank_change_020)) AS INTEGER),
           coalesce(max(abs(rank_change_020)) <= 2, false) FROM rv )
