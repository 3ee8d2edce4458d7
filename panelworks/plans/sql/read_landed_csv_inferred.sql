, split_lines AS (
    SELECT file_name, line_no,
           list_transform(regexp_extract_all(clean, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND suffix(f, '"')
                                    THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM landed_clean WHERE has_header AND (line_no = 1 OR clean <> '')
),
names AS (
    SELECT file_name, unnest(fields) AS column_name, unnest(range(1, len(fields) + 1)) AS position FROM split_lines WHERE line_no = 1
),
texts AS (
    SELECT n.file_name, n.position, n.column_name, l.line_no, coalesce(l.fields[n.position], '') AS text
    FROM names n LEFT JOIN split_lines l ON n.file_name = l.file_name AND l.line_no <> 1
)
SELECT file_name, CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN count(*) FILTER (text <> '') = 0 THEN 'string'
            WHEN bool_and(lower(text) IN ('true', 'false')) FILTER (text <> '') THEN 'boolean'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL) FILTER (text <> '') THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FILTER (text <> '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (text <> '') AS filled_rows, count(line_no) FILTER (text = '') AS empty_rows
FROM texts GROUP BY file_name, position, column_name
