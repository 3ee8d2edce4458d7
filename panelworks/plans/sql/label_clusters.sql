SELECT cluster, area_count, avg_evi, avg_dri, avg_risk_gap, cluster_label FROM standin_labels
