-- Specific categories by year, zeros included.
WITH kept AS (
    SELECT id, category, year(ts)::INT AS year FROM incidents
    WHERE ts IS NOT NULL AND category NOT IN ('OTHER OFFENSES', 'NON-CRIMINAL', 'WARRANTS')
), pairs AS (
    SELECT category, unnest((SELECT list(DISTINCT year) FROM kept)) AS year
    FROM (SELECT DISTINCT category FROM kept)
)
SELECT category, year, count(id) AS n FROM pairs LEFT JOIN kept USING (category, year) GROUP BY ALL
