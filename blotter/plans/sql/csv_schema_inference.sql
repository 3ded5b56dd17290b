-- Each file's columns, with the narrowest type that all their values have.
WITH lines AS (
    SELECT 'labelled' AS source, file_id, line_no, line_text FROM incident_lines
    UNION
    SELECT 'unlabelled', file_id, line_no, line_text FROM unlabelled_lines
), split AS (
    SELECT source, file_id, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields,
           CASE WHEN regexp_full_match(unmarked || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(unmarked || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS as_names
    FROM (SELECT *, regexp_replace(line_text, '^\x{FEFF}', '') AS unmarked FROM lines)
), headers AS (
    SELECT source, file_id, as_names AS names FROM split WHERE line_no = 1
), named AS (
    SELECT source, file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM headers
), cells AS (
    SELECT source, file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM split JOIN headers USING (source, file_id)
    WHERE line_no <> 1 AND len(fields) = len(names) AND as_names <> names
), typed AS (
    SELECT source, file_id, column_no, field, nullif(nullif(field, ''), 'NA') AS v,
           CASE WHEN regexp_full_match(field, '[+-]?\d+')
                THEN try_cast(field AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf')
                THEN try_cast(field AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(field AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT source, file_id, column_no::INT AS column_no, column_name,
       CASE count(v) WHEN 0 THEN 'string' WHEN count(whole) THEN 'bigint'
                     WHEN count(number) THEN 'double' WHEN count(moment) THEN 'timestamp'
                     ELSE 'string' END AS inferred_type,
       count(v) AS n_values, count(field) - count(v) AS n_missing
FROM named LEFT JOIN typed USING (source, file_id, column_no)
GROUP BY source, file_id, column_no, column_name
