-- Every incident's class number and column-safe label.
WITH codes AS (
    SELECT category, row_number() OVER (ORDER BY category)::INT AS label_code
    FROM (SELECT DISTINCT category FROM incidents WHERE category IS NOT NULL)
)
SELECT id, category, label_code, (SELECT count(*)::INT FROM codes) AS n_classes,
       regexp_replace(CASE WHEN regexp_matches(category, '^(\p{L}|\.$|\.[^0-9])') THEN category
                           ELSE 'X' || category END, '[^\p{L}0-9._]', '.', 'g') AS safe_label
FROM incidents LEFT JOIN codes USING (category)
