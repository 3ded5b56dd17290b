-- Lines per year and category, counted in one go.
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
    SELECT v[2] AS category,
           CASE WHEN regexp_full_match(v[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(v[1] AS TIMESTAMP) END AS ts
    FROM records
), counts AS (
    SELECT year(ts)::INT AS year, category, count(*) AS n
    FROM typed WHERE ts IS NOT NULL AND category IS NOT NULL GROUP BY ALL
), leaders AS (
    SELECT category FROM counts GROUP BY category ORDER BY sum(n) DESC, category LIMIT 10
)
SELECT year, category, n, category IN (SELECT category FROM leaders) AS in_top_ten FROM counts
