-- Every data line of the labelled exports, with its status and typed fields.
WITH split AS (
    SELECT file_id, line_no,
           line_text = ''
               OR regexp_matches(line_text, '^\x{FEFF}?(Dates|"Dates")(,|$)') AS is_skipped,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT DISTINCT file_id, line_no, line_text FROM incident_lines)
), records AS (
    SELECT file_id, line_no, is_skipped,
           CASE WHEN len(fields) = 9 THEN [nullif(nullif(f, ''), 'NA') FOR f IN fields] END AS v
    FROM split
), typed AS (
    SELECT file_id, line_no, v,
           CASE WHEN regexp_full_match(v[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(v[1] AS TIMESTAMP) END AS ts,
           CASE WHEN regexp_full_match(v[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf')
                THEN try_cast(v[8] AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(v[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf')
                THEN try_cast(v[9] AS DOUBLE) END AS y
    FROM records WHERE NOT is_skipped
)
SELECT file_id, line_no,
       CASE WHEN v IS NULL THEN 'malformed'
            WHEN (v[1] IS NOT NULL AND ts IS NULL) OR (v[8] IS NOT NULL AND x IS NULL)
                 OR (v[9] IS NOT NULL AND y IS NULL) THEN 'bad_value'
            ELSE 'ok' END AS status,
       ts, v[2] AS category, v[3] AS description, v[4] AS day_of_week, v[5] AS district,
       v[6] AS resolution, v[7] AS address, x, y
FROM typed
