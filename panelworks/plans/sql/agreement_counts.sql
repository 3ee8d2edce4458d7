SELECT method_agreement, count(*) AS area_count FROM agreement GROUP BY method_agreement
