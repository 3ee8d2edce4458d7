SELECT comparison, count(*) AS area_count FROM (SELECT l.area_code, l.cluster AS left_cluster, ll.cluster_label AS left_label, r.cluster AS right_cluster,
       rl.cluster_label AS right_label,
       CASE WHEN coalesce(ll.cluster_label = rl.cluster_label, false) THEN 'Same' ELSE 'Different' END AS comparison
FROM standin l JOIN standin_labels ll ON l.cluster = ll.cluster
JOIN standin_right r ON l.area_code = r.area_code
JOIN standin_right_labels rl ON r.cluster = rl.cluster) GROUP BY comparison
