SELECT DISTINCT 'year' AS domain, CAST(year AS VARCHAR) AS value FROM observations
UNION SELECT DISTINCT 'area_code', area_code FROM observations
UNION SELECT DISTINCT 'indicator_code', indicator_code FROM observations
