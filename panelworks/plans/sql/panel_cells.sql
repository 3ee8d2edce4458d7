-- Shared definitions: raw feed -> current values -> dense panel -> filled panel -> wide table -> index.
WITH
parsed AS (
    SELECT o.*,
           regexp_replace(o.value, '^\s+|\s+$', '', 'g') AS _text
    FROM observations o
),
coerced AS (
    SELECT p.*,
           CASE WHEN regexp_full_match(_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(_text AS DOUBLE))
                THEN TRY_CAST(_text AS DOUBLE) END AS value_num
    FROM parsed p
),
kept AS (
    SELECT c.* FROM coerced c
    WHERE c.area_code IN (SELECT area_code FROM areas)
      AND c.indicator_code IN (SELECT indicator_code FROM indicators)
      AND c.year BETWEEN 2015 AND 2025
),
current_obs AS (
    SELECT area_code, indicator_code, year, value_num AS value, source, release_id, reported_at
    FROM (
        SELECT k.*, row_number() OVER (
            PARTITION BY area_code, indicator_code, year
            ORDER BY reported_at DESC, release_id DESC, value DESC NULLS LAST, source DESC NULLS LAST) AS _rn
        FROM kept k
    ) WHERE _rn = 1
),
grid AS (
    SELECT a.area_code, a.area_name, coalesce(a.is_benchmark, false) AS is_benchmark,
           i.indicator_code, i.indicator_name, i.indicator_group, i.short_name,
           CAST(y.year AS INTEGER) AS year
    FROM areas a CROSS JOIN indicators i CROSS JOIN (SELECT unnest(range(2015, 2026)) AS year) y
),
panel AS (
    SELECT g.*, c.value, c.source, c.value IS NULL AS is_missing
    FROM grid g LEFT JOIN current_obs c
      ON g.area_code = c.area_code AND g.indicator_code = c.indicator_code AND g.year = c.year
),
filled AS (
    SELECT p.*, p.value AS value_original,
           last_value(p.value IGNORE NULLS) OVER (
               PARTITION BY p.area_code, p.indicator_code ORDER BY p.year
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value_cleaned
    FROM panel p
    WHERE p.year BETWEEN 2015 AND 2024 AND p.short_name IS NOT NULL
),
clean AS (
    SELECT area_code, area_name, is_benchmark, indicator_code, indicator_name, indicator_group, year, source,
           value_original, value_original IS NULL AS was_missing_originally, value_cleaned,
           value_original IS NULL AND value_cleaned IS NOT NULL AS was_imputed,
           CASE WHEN value_original IS NULL AND value_cleaned IS NOT NULL THEN 'ffill' ELSE 'none' END AS impute_method,
           CASE WHEN value_original IS NOT NULL THEN 'not_missing'
                WHEN value_cleaned IS NULL THEN 'missing_checked'
                WHEN year = 2024 THEN 'end_of_series'
                ELSE 'middle_of_series' END AS missing_position,
           2024 AS latest_year_in_series,
           CASE WHEN value_original IS NULL AND value_cleaned IS NOT NULL
                THEN 'previous available year is used as a conservative proxy' ELSE 'none' END AS imputation_assumption,
           short_name
    FROM filled
),
wide AS (
    SELECT area_code, area_name, is_benchmark, year,
           max(CASE WHEN short_name = 'ind_emp' THEN value_cleaned END) AS ind_emp,
           max(CASE WHEN short_name = 'agr_emp' THEN value_cleaned END) AS agr_emp,
           max(CASE WHEN short_name = 'srv_emp' THEN value_cleaned END) AS srv_emp,
           max(CASE WHEN short_name = 'unemp' THEN value_cleaned END) AS unemp,
           max(CASE WHEN short_name = 'youth_unemp' THEN value_cleaned END) AS youth_unemp,
           max(CASE WHEN short_name = 'net_user' THEN value_cleaned END) AS net_user,
           max(CASE WHEN short_name = 'mobile_sub' THEN value_cleaned END) AS mobile_sub,
           max(CASE WHEN short_name = 'broadband' THEN value_cleaned END) AS broadband
    FROM clean
    WHERE value_cleaned IS NOT NULL
    GROUP BY area_code, area_name, is_benchmark, year
),
bounds AS (
    SELECT min(ind_emp) AS lo_ind_emp, max(ind_emp) AS hi_ind_emp,
           min(agr_emp) AS lo_agr_emp, max(agr_emp) AS hi_agr_emp,
           min(srv_emp) AS lo_srv_emp, max(srv_emp) AS hi_srv_emp,
           min(unemp) AS lo_unemp, max(unemp) AS hi_unemp,
           min(youth_unemp) AS lo_youth_unemp, max(youth_unemp) AS hi_youth_unemp,
           min(net_user) AS lo_net_user, max(net_user) AS hi_net_user,
           min(mobile_sub) AS lo_mobile_sub, max(mobile_sub) AS hi_mobile_sub,
           min(broadband) AS lo_broadband, max(broadband) AS hi_broadband
    FROM wide
),
scaled AS (
    SELECT w.*,
           CASE WHEN hi_ind_emp > lo_ind_emp THEN (ind_emp - lo_ind_emp) / (hi_ind_emp - lo_ind_emp) END AS ind_emp_n,
           CASE WHEN hi_agr_emp > lo_agr_emp THEN (agr_emp - lo_agr_emp) / (hi_agr_emp - lo_agr_emp) END AS agr_emp_n,
           CASE WHEN hi_srv_emp > lo_srv_emp THEN (srv_emp - lo_srv_emp) / (hi_srv_emp - lo_srv_emp) END AS srv_emp_n,
           CASE WHEN hi_unemp > lo_unemp THEN (unemp - lo_unemp) / (hi_unemp - lo_unemp) END AS unemp_n,
           CASE WHEN hi_youth_unemp > lo_youth_unemp
                THEN (youth_unemp - lo_youth_unemp) / (hi_youth_unemp - lo_youth_unemp) END AS youth_unemp_n,
           CASE WHEN hi_net_user > lo_net_user THEN (net_user - lo_net_user) / (hi_net_user - lo_net_user) END AS net_user_n,
           CASE WHEN hi_mobile_sub > lo_mobile_sub
                THEN (mobile_sub - lo_mobile_sub) / (hi_mobile_sub - lo_mobile_sub) END AS mobile_sub_n,
           CASE WHEN hi_broadband > lo_broadband
                THEN (broadband - lo_broadband) / (hi_broadband - lo_broadband) END AS broadband_n
    FROM wide w CROSS JOIN bounds
),
evi AS (
    SELECT s.*,
           CAST(0.30 AS DOUBLE) * ind_emp_n + CAST(0.20 AS DOUBLE) * agr_emp_n
             + CAST(0.25 AS DOUBLE) * unemp_n + CAST(0.25 AS DOUBLE) * youth_unemp_n AS evi_main,
           (net_user_n + mobile_sub_n + broadband_n) / CAST(3.0 AS DOUBLE) AS dri
    FROM scaled s
),
indexed AS (
    SELECT e.*,
           CAST(0.90 AS DOUBLE) * evi_main + CAST(0.10 AS DOUBLE) * srv_emp_n AS evi_robust_010,
           CAST(0.80 AS DOUBLE) * evi_main + CAST(0.20 AS DOUBLE) * srv_emp_n AS evi_robust_020
    FROM evi e
),
area_index AS (
    SELECT area_code, area_name, is_benchmark, year, evi_main, evi_robust_010, evi_robust_020, dri,
           evi_main - dri AS risk_gap, evi_robust_010 - dri AS risk_gap_robust_010,
           evi_robust_020 - dri AS risk_gap_robust_020
    FROM indexed
),
snap AS (
    SELECT * FROM area_index WHERE year = 2024
),
cuts AS (
    SELECT median(evi_main) AS evi_cut, median(dri) AS dri_cut FROM snap WHERE NOT is_benchmark
),
averages AS (
    SELECT area_code, area_name, is_benchmark,
           avg(evi_main) AS evi_main_avg, avg(evi_robust_010) AS evi_robust_010_avg,
           avg(evi_robust_020) AS evi_robust_020_avg, avg(dri) AS dri_avg, avg(risk_gap) AS risk_gap_avg,
           avg(risk_gap_robust_010) AS risk_gap_robust_010_avg, avg(risk_gap_robust_020) AS risk_gap_robust_020_avg
    FROM area_index WHERE year BETWEEN 2019 AND 2024
    GROUP BY area_code, area_name, is_benchmark
),
points AS (
    SELECT area_code, area_name, evi_main_avg, dri_avg, risk_gap_avg FROM averages WHERE NOT is_benchmark
),
avg_cuts AS (
    SELECT median(evi_main_avg) AS evi_avg_cut, median(dri_avg) AS dri_avg_cut FROM points
),
rv AS (
SELECT area_code, area_name, is_benchmark, rank_main, rank_robust_010, rank_robust_020,
       rank_robust_010 - rank_main AS rank_change_010, rank_robust_020 - rank_main AS rank_change_020,
       risk_gap, risk_gap_robust_010, risk_gap_robust_020 FROM (
    SELECT s.*, CAST(CASE WHEN risk_gap IS NOT NULL THEN rank() OVER (ORDER BY risk_gap DESC NULLS LAST) END AS INTEGER) AS rank_main, CAST(CASE WHEN risk_gap_robust_010 IS NOT NULL THEN rank() OVER (ORDER BY risk_gap_robust_010 DESC NULLS LAST) END AS INTEGER) AS rank_robust_010,
           CAST(CASE WHEN risk_gap_robust_020 IS NOT NULL THEN rank() OVER (ORDER BY risk_gap_robust_020 DESC NULLS LAST) END AS INTEGER) AS rank_robust_020 FROM snap s)
),
rva AS (
SELECT area_code, year, rank_main, rank_robust_010, rank_robust_020,
       rank_robust_010 - rank_main AS rank_change_010, rank_robust_020 - rank_main AS rank_change_020 FROM (
    SELECT a.*, CAST(CASE WHEN risk_gap IS NOT NULL THEN rank() OVER (PARTITION BY year ORDER BY risk_gap DESC NULLS LAST) END AS INTEGER) AS rank_main, CAST(CASE WHEN risk_gap_robust_010 IS NOT NULL THEN rank() OVER (PARTITION BY year ORDER BY risk_gap_robust_010 DESC NULLS LAST) END AS INTEGER) AS rank_robust_010,
           CAST(CASE WHEN risk_gap_robust_020 IS NOT NULL THEN rank() OVER (PARTITION BY year ORDER BY risk_gap_robust_020 DESC NULLS LAST) END AS INTEGER) AS rank_robust_020 FROM area_index a)
),
qm AS (
SELECT area_code, area_name, is_benchmark,
       CASE WHEN is_benchmark THEN 'Benchmark' ELSE 'Sample' END AS sample_role, year, evi_main, dri, risk_gap,
       CASE WHEN evi_main >= evi_cut THEN 'High EVI' ELSE 'Low EVI' END AS evi_level,
       CASE WHEN dri >= dri_cut THEN 'High DRI' ELSE 'Low DRI' END AS dri_level,
       CASE WHEN evi_main >= evi_cut THEN 'High vulnerability' ELSE 'Low vulnerability' END || ' + ' ||
       CASE WHEN dri >= dri_cut THEN 'High readiness' ELSE 'Low readiness' END AS readiness_quadrant
FROM snap CROSS JOIN cuts
),
indexed_all AS (
    SELECT i.*, evi_main - dri AS risk_gap, evi_robust_010 - dri AS risk_gap_robust_010,
           evi_robust_020 - dri AS risk_gap_robust_020
    FROM indexed i
),
api_attempts AS (
    SELECT DISTINCT response_id, area_code, indicator_code, attempt, url, status, body, error,
           coalesce(status = 200 AND CASE WHEN json_valid(body)
                                          THEN json_type(body) = 'ARRAY' AND json_array_length(body) >= 2 END,
                    false) AS ok,
           CASE WHEN status IS NULL THEN error
                WHEN status <> 200 THEN 'status code ' || status
                WHEN NOT coalesce(CASE WHEN json_valid(body)
                                       THEN json_type(body) = 'ARRAY' AND json_array_length(body) >= 2 END, false)
                THEN 'invalid json structure' END AS err
    FROM api_responses
),
standin_seeds AS (
    SELECT * FROM (
        SELECT evi_main_avg AS sx, dri_avg AS sy, CAST(row_number() OVER (ORDER BY area_code) - 1 AS INTEGER) AS cid
        FROM points WHERE evi_main_avg IS NOT NULL AND dri_avg IS NOT NULL
    ) WHERE cid < 3
),
standin_right_seeds AS (
    SELECT * FROM (
        SELECT evi_main_avg AS sx, dri_avg AS sy, CAST(row_number() OVER (ORDER BY area_code DESC) - 1 AS INTEGER) AS cid
        FROM points WHERE evi_main_avg IS NOT NULL AND dri_avg IS NOT NULL
    ) WHERE cid < 3
),
standin AS (
    SELECT p.*,
           CASE WHEN p.evi_main_avg IS NOT NULL AND p.dri_avg IS NOT NULL THEN (
               SELECT s.cid FROM standin_seeds s
               ORDER BY (p.evi_main_avg - s.sx) * (p.evi_main_avg - s.sx) + (p.dri_avg - s.sy) * (p.dri_avg - s.sy), s.cid
               LIMIT 1) END AS cluster
    FROM points p
),
standin_right AS (
    SELECT p.*,
           CASE WHEN p.evi_main_avg IS NOT NULL AND p.dri_avg IS NOT NULL THEN (
               SELECT s.cid FROM standin_right_seeds s
               ORDER BY (p.evi_main_avg - s.sx) * (p.evi_main_avg - s.sx) + (p.dri_avg - s.sy) * (p.dri_avg - s.sy), s.cid
               LIMIT 1) END AS cluster
    FROM points p
),
standin_summary AS (
    SELECT cluster, count(*) AS area_count, avg(evi_main_avg) AS avg_evi, avg(dri_avg) AS avg_dri,
           avg(risk_gap_avg) AS avg_risk_gap
    FROM standin WHERE cluster IS NOT NULL GROUP BY cluster
),
standin_labels AS (
    SELECT s.*,
           CASE WHEN avg_evi >= evi_avg_cut THEN 'High vulnerability' ELSE 'Low vulnerability' END || ' - ' ||
           CASE WHEN avg_dri >= dri_avg_cut THEN 'High readiness' ELSE 'Low readiness' END AS cluster_label
    FROM standin_summary s CROSS JOIN avg_cuts
),
standin_right_labels AS (
    SELECT cluster,
           CASE WHEN avg(evi_main_avg) >= any_value(evi_avg_cut) THEN 'High vulnerability' ELSE 'Low vulnerability' END || ' - ' ||
           CASE WHEN avg(dri_avg) >= any_value(dri_avg_cut) THEN 'High readiness' ELSE 'Low readiness' END AS cluster_label
    FROM standin_right CROSS JOIN avg_cuts WHERE cluster IS NOT NULL GROUP BY cluster
),
avg_quadrants AS (
    SELECT area_code, evi_main_avg, dri_avg,
           CASE WHEN evi_main_avg >= evi_avg_cut THEN 'High vulnerability' ELSE 'Low vulnerability' END || ' + ' ||
           CASE WHEN dri_avg >= dri_avg_cut THEN 'High readiness' ELSE 'Low readiness' END AS avg_readiness_quadrant
    FROM points CROSS JOIN avg_cuts
),
comparison AS (
    SELECT p.area_code, p.area_name, p.evi_main_avg, p.dri_avg, p.risk_gap_avg, q.avg_readiness_quadrant,
           m.readiness_quadrant AS quadrant_2024, s.cluster, l.cluster_label
    FROM points p
    LEFT JOIN avg_quadrants q ON p.area_code = q.area_code
    LEFT JOIN qm m ON p.area_code = m.area_code
    LEFT JOIN standin s ON p.area_code = s.area_code
    LEFT JOIN standin_labels l ON s.cluster = l.cluster
),
agreement AS (
    SELECT c.*, CASE WHEN coalesce(avg_readiness_quadrant = replace(cluster_label, ' - ', ' + '), false)
                     THEN 'Same' ELSE 'Different' END AS method_agreement
    FROM comparison c
),
landed_clean AS (
    SELECT file_name, line_no, line,
           regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END,
                          chr(13) || '$', '') AS clean,
           NOT suffix(file_name, '_noheader.csv') AS has_header
    FROM landed_lines
),
landed_fields AS (
    SELECT l.*,
           list_transform(regexp_extract_all(clean, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"')
                                    THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM landed_clean l
    WHERE clean <> '' AND NOT (has_header AND line_no = 1)
),
landed_checked AS (
    SELECT f.*,
           regexp_replace(fields[6], '^\s+|\s+$', '', 'g') AS year_text,
           regexp_replace(fields[7], '^\s+|\s+$', '', 'g') AS value_text,
           lower(regexp_replace(fields[3], '^\s+|\s+$', '', 'g')) AS flag_text
    FROM landed_fields f
),
landed_rows AS (
    SELECT c.*,
           CASE WHEN len(fields) <> 7 THEN 'field_count'
                WHEN NOT regexp_full_match(year_text, '[+-]?[0-9]+') OR TRY_CAST(year_text AS INTEGER) IS NULL THEN 'bad_year'
                WHEN value_text <> '' AND NOT coalesce(
                         regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(value_text AS DOUBLE)), false) THEN 'bad_value'
                WHEN flag_text NOT IN ('true', 'false', '') THEN 'bad_flag' END AS reason
    FROM landed_checked c
),
landed_good AS (
    SELECT file_name, line_no, has_header, NULLIF(fields[1], '') AS area_code, NULLIF(fields[2], '') AS area_name,
           CASE flag_text WHEN 'true' THEN true WHEN 'false' THEN false END AS is_benchmark,
           NULLIF(fields[4], '') AS indicator_code, NULLIF(fields[5], '') AS indicator_group,
           CAST(year_text AS INTEGER) AS year,
           CASE WHEN value_text <> '' THEN CAST(value_text AS DOUBLE) END AS value
    FROM landed_rows WHERE reason IS NULL
)
