SELECT area_code, avg_readiness_quadrant, quadrant_2024, cluster, cluster_label, method_agreement FROM agreement
