-- Kinds of offence by year, zeros included.
WITH kept AS (
    SELECT id, coalesce(collar, 'OTHER') AS collar, year(ts)::INT AS year
    FROM incidents LEFT JOIN categories USING (category)
    WHERE ts IS NOT NULL AND category NOT IN ('OTHER OFFENSES', 'NON-CRIMINAL', 'WARRANTS')
), pairs AS (
    SELECT collar, unnest((SELECT list(DISTINCT year) FROM kept)) AS year
    FROM (SELECT DISTINCT collar FROM kept)
)
SELECT collar, year, count(id) AS n FROM pairs LEFT JOIN kept USING (collar, year) GROUP BY ALL
