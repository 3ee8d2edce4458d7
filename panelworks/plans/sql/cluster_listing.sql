SELECT CAST(row_number() OVER (ORDER BY s.cluster, s.area_code) AS INTEGER) AS position, s.area_code, s.area_name,
       round(s.evi_main_avg, 3) AS evi_main_avg, round(s.dri_avg, 3) AS dri_avg, round(s.risk_gap_avg, 3) AS risk_gap_avg,
       s.cluster, l.cluster_label
FROM standin s JOIN standin_labels l ON s.cluster = l.cluster
