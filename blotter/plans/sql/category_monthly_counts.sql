-- Incidents per category and month.
SELECT category, year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS n
FROM incidents WHERE category IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
