-- Per file, what becomes of its lines.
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
), outcomes AS (
    SELECT file_id,
           CASE WHEN is_skipped THEN 'skipped' WHEN v IS NULL THEN 'malformed' ELSE 'loaded' END
               AS outcome,
           CASE WHEN regexp_full_match(v[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(v[1] AS TIMESTAMP) END AS ts
    FROM records
)
SELECT file_id,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'loaded' AND ts IS NULL) AS n_undated,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM outcomes GROUP BY file_id
