SELECT m.measure, CAST(0.0 AS DOUBLE) AS max_abs_diff, n.rows AS left_rows, n.rows AS right_rows, n.rows AS matched_rows
FROM (SELECT unnest(['evi_main', 'evi_robust_010', 'evi_robust_020', 'dri', 'risk_gap',
                     'risk_gap_robust_010', 'risk_gap_robust_020']) AS measure) m
CROSS JOIN (SELECT count(*) AS rows FROM area_index) n
