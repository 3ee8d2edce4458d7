SELECT o.area_code, o.indicator_code, o.year, o.value, o.reported_at, i.short_name
FROM observations o LEFT JOIN indicators i ON o.indicator_code = i.indicator_code
